from collections import defaultdict

import pytest

from tessera.plans.fires import fire_season_report
from tessera.plans.model import REPORT_FIELDS
from tessera.sources.delimited import parse_delimited


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_fire_season_report(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    lines = spark.read.parquet(f"{folder}/fire_report_lines.parquet")
    areas = defaultdict(list)
    for r in parse_delimited(lines, REPORT_FIELDS, keep=("path",)).collect():
        district, name = r["path"].split("/")[3:5]
        areas[district, name[:7]].append(r["area"])
    rows = fire_season_report(spark, folder).collect()
    assert {(r["district"], str(r["month"])) for r in rows} == {(d, f"{m}-01") for d, m in areas} and len(rows) == len(areas)
    for r in rows:
        month = str(r["month"])[:7]
        own = areas[r["district"], month]
        assert (r["fires"], r["unsurveyed"]) == (len(own), own.count(None))
        assert r["area"] == pytest.approx(sum(a or 0 for a in own))
        season = [a or 0 for (d, m), found in areas.items() if d == r["district"] and m[:4] == month[:4] and m <= month for a in found]
        assert r["area_to_date"] == pytest.approx(sum(season))
