"""Table names keep their exact spelling; targets follow the mapping's schema."""

from __future__ import annotations

import pytest

from bulkframe.spec import TableName


def test_names_are_kept_exactly():
    t = TableName("Order", "Sales Space")
    assert (t.schema, t.table) == ("Sales Space", "Order")
    assert TableName('Kite "EU"').table == 'Kite "EU"'


@pytest.mark.parametrize("bad", ["", "   ", "a\x00b"])
def test_blank_and_nul_names_are_rejected(bad):
    with pytest.raises(ValueError):
        TableName(bad)
    with pytest.raises(ValueError):
        TableName("t", bad)


def test_runtime_target_must_agree_with_the_mapping():
    assert TableName("product").with_target("tenant_a") == TableName("product", "tenant_a")
    assert TableName("product", "tenant_a").with_target("tenant_a").schema == "tenant_a"
    with pytest.raises(ValueError):
        TableName("product", "tenant_a").with_target("tenant_b")
