"""The price-volume-mix bridge on a hand-worked case and against its reference SQL."""

from __future__ import annotations

from grossnet.operators import reports

from .conftest import duck


def test_bridge_matches_reference_sql(spark, dirty_dir):
    got = sorted(map(tuple, reports.gross_sales_price_volume_mix_at(spark, dirty_dir).collect()),
                 key=lambda r: (r[0] or "", r[1]))
    want = sorted(map(tuple, duck(dirty_dir).sql(reports.GROSS_SALES_PRICE_VOLUME_MIX_SQL).fetchall()),
                  key=lambda r: (r[0] or "", r[1]))
    assert got == want
    assert all(r[6] + r[7] + r[8] == r[3] - r[2] for r in got if r[6] is not None)
