import pytest

from quilha.llm import members
from quilha.llm.members import likely_members


@pytest.mark.parametrize("bits, most", [(1 << 26, 401), (256, 2000)])
def test_no_partner_is_lost(spark, monkeypatch, bits, most):
    monkeypatch.setattr(members, "BITS", bits)
    rows = spark.range(-1000, 1000).selectExpr("id as doc_id", "'x' as text")
    found = [r.doc_id for r in likely_members(rows, "doc_id", spark.range(-200, 200)).collect()]
    assert len(found) == len(set(found)) <= most
    assert set(found) >= set(range(-200, 200))
    assert likely_members(rows, "doc_id", spark.range(0)).count() == 0
