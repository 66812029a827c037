"""The product feed loaded into one route's schema as a stream.

The stream itself keeps no state. A redelivered message is recognised by its feed_seq in what earlier
micro-batches wrote; sequence numbers grow with time, so only the files around those of a micro-batch
are read, however long the stream has run and however late a copy comes. Each micro-batch checks its records against the row rules and the maker reference, drops any whose sku or id
is already stored, lets the earliest feed_seq win among the rest, appends the winners to the
store under a load id made of the stream and the batch (a replay replaces those rows), and sends
every other record to a quarantine with the first rule it broke.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from bulkframe.functions.values import enum_valid, generated_uuid, is_uuid
from bulkframe.operators.claims import resolve_first_claims
from bulkframe.operators.skew import keyed_join
from bulkframe.plans import products as P
from bulkframe.plans.loads import store_table, stored_rows
from bulkframe.session import materialize
from bulkframe.sources.store import PartitionedTable
from bulkframe.sources.tables import read_table
from bulkframe.streaming.common import earlier_batches, read_batches, run_to_end, stream_dirs, stream_id, table_stream, write_batch

OUTPUT_SCHEMA = T.StructType([T.StructField("feed_seq", T.LongType())] + [
    f for f in P.STORE_SCHEMA.fields if f.name not in ("load_id", "batch_no")])
QUARANTINE_SCHEMA = T.StructType([T.StructField("feed_seq", T.LongType()), T.StructField("rule", T.StringType())])
# Rules in the order the first broken one is reported.
RULE_ORDER = ["null_record", "type", "not_null", "check", "unique", "foreign_key"]


def _keys(rows: DataFrame) -> DataFrame:
    sku = F.concat(F.lit("sku\u0001"), F.col("sku"))
    rid = F.concat(F.lit("id\u0001"), F.lower(F.col("id")))
    return (rows.select("feed_seq", F.when(F.col("sku").isNotNull(), sku).alias("key"))
            .unionByName(rows.select("feed_seq", F.when(F.col("id").isNotNull(), rid).alias("key")))
            .where(F.col("key").isNotNull()))


def import_micro_batch(spark: SparkSession, data_dir: str, batch: DataFrame, route: str, schema: str,
                       table: PartitionedTable, output: str, quarantine: str, own_id: str, batch_id: int) -> None:
    """Load the messages of one micro-batch that are for ``route`` and that no earlier one held.

    ``own_id`` tells streams that share a store apart: a replayed batch replaces its own rows
    and no other stream's.
    """
    load_id = f"stream-{own_id}-{batch_id}"
    mine = batch.where(F.col("route") == F.lit(route)).select("feed_seq", "record").dropDuplicates(["feed_seq"])
    mine = materialize(mine, "feed-batch")
    first, last = mine.agg(F.min("feed_seq"), F.max("feed_seq")).first()
    if first is not None:
        near = F.col("feed_seq").between(first, last)
        done = [earlier_batches(spark, root, "feed_seq bigint", batch_id).where(near) for root in (output, quarantine)]
        mine = materialize(mine.join(done[0].unionByName(done[1]), "feed_seq", "left_anti"), "feed-batch-new")
    rec = F.col("record")
    mapped = P.mapped_columns(mine)
    type_bad = ((rec.getField("id").isNotNull() & ~is_uuid(rec.getField("id")))
                | (rec.getField("status").isNotNull() & ~enum_valid(rec.getField("status"), P.STATUS_VALUES))
                | (rec.getField("priority").isNotNull()
                   & ~enum_valid(rec.getField("priority"), list(P.PRIORITY_CODES))))
    null_bad = F.lit(False)
    for c in P.FEED_NOT_NULL:
        null_bad = null_bad | mapped[c].isNull()
    check_bad = F.coalesce((mapped["price"] < 0) | (mapped["stock"] < 0), F.lit(False))
    row_rule = (F.when(rec.isNull(), F.lit("null_record")).when(type_bad, F.lit("type"))
                .when(null_bad, F.lit("not_null")).when(check_bad, F.lit("check")))
    rows = mine.select("feed_seq", *[v.alias(k) for k, v in mapped.items()], row_rule.alias("_bf_row_rule"))

    makers = read_table(spark, data_dir, "makers").select("maker_id").distinct()
    dangling = keyed_join(rows.where(F.col("maker_id").isNotNull()).select("feed_seq", "maker_id"), makers,
                           ["maker_id"], "left_anti").select("feed_seq").withColumn("_bf_fk", F.lit(True))
    prior = stored_rows(spark, data_dir, table).where(
        (F.col("target_schema") == F.lit(schema)) & (F.col("load_id") != F.lit(load_id)))
    claims = _keys(rows)
    # Only the stored keys this batch claims matter: the store's keys are filtered against the
    # batch's (broadcast once their size is checked), so the store is scanned but never shuffled.
    batch_keys = P.small_dimension(claims.select("key").distinct())
    taken = (_keys(prior.withColumn("feed_seq", F.lit(None).cast("bigint"))).select("key")
             .join(batch_keys, "key", "left_semi").distinct())
    blocked = (claims.join(taken, "key", "left_semi").select("feed_seq").distinct()
               .withColumn("_bf_stored", F.lit(True)))
    judged = rows.join(dangling, "feed_seq", "left").join(blocked, "feed_seq", "left")
    static_ok = (F.col("_bf_row_rule").isNull() & ~F.coalesce("_bf_fk", F.lit(False))
                 & ~F.coalesce("_bf_stored", F.lit(False)))
    judged = materialize(judged.withColumn("_bf_ok", static_ok), "feed-batch-judged")

    eligible = claims.join(judged.where("_bf_ok").select("feed_seq"), "feed_seq", "left_semi").withColumn(
        "order", F.col("feed_seq"))
    verdict = resolve_first_claims(eligible, "feed_seq", "order", "key")
    winners = claims.join(verdict.where("accepted").select("feed_seq"), "feed_seq", "left_semi").select(
        F.col("feed_seq").alias("_bf_w"), "key")
    beaten = (claims.join(winners, "key").where(F.col("_bf_w") < F.col("feed_seq")).select("feed_seq")
              .unionByName(verdict.where(~F.col("accepted")).select("feed_seq")).distinct()
              .withColumn("_bf_late", F.lit(True)))
    judged = judged.join(beaten, "feed_seq", "left")
    late = F.coalesce("_bf_late", F.lit(False)) | F.coalesce("_bf_stored", F.lit(False))
    rule = (F.when(F.col("_bf_row_rule").isNotNull(), F.col("_bf_row_rule")).when(late, F.lit("unique"))
            .when(F.coalesce("_bf_fk", F.lit(False)), F.lit("foreign_key")))
    decided = materialize(judged.withColumn("_bf_rule", rule), "feed-batch-decided")

    fresh = generated_uuid(F.lit(own_id), F.lit(route), F.col("feed_seq"))
    appended = decided.where(F.col("_bf_rule").isNull()).select(
        "feed_seq", *[F.coalesce(F.col("id"), fresh).alias("id") if c == "id" else
                      F.lit(schema).alias(c) if c == "target_schema" else F.col(c)
                      for c in OUTPUT_SCHEMA.fieldNames()[1:]])
    table.replace(appended.select(
        *[F.lit(load_id).alias(c) if c == "load_id" else F.lit(1).alias(c) if c == "batch_no" else F.col(c)
          for c in P.STORE_COLUMNS]), load_id)
    write_batch(appended, output, batch_id)
    write_batch(decided.where(F.col("_bf_rule").isNotNull()).select("feed_seq", F.col("_bf_rule").alias("rule")),
                quarantine, batch_id)


def start_feed_import(spark: SparkSession, data_dir: str, feed: DataFrame, route: str, table: PartitionedTable,
                      output: str, quarantine: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start loading a feed stream into ``route``'s schema of ``table``."""
    schema = P.resolve_route(spark, data_dir, route)
    own_id = stream_id(spark, checkpoint)

    def load(batch: DataFrame, batch_id: int) -> None:
        import_micro_batch(spark, data_dir, batch, route, schema, table, output, quarantine, own_id, batch_id)

    writer = feed.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def import_products_stream(spark: SparkSession, data_dir: str, route: str = "north-shop") -> DataFrame:
    """Rows the feed stream appended for ``route``, with their feed_seq."""
    output, checkpoint = stream_dirs(spark, "feed-stream")
    table = store_table(spark, f"{output}/store")
    run_to_end(start_feed_import(spark, data_dir, table_stream(spark, data_dir, "product_feed"), route, table,
                                 f"{output}/appended", f"{output}/quarantine", checkpoint))
    return read_batches(spark, f"{output}/appended", OUTPUT_SCHEMA)
