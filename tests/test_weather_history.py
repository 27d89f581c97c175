"""Weather over time, against plain Python over the parsed observations."""

import datetime
import itertools
from collections import defaultdict

import pytest

from tessera.plans import weather_history as history
from tessera.plans.model import REPORT_FIELDS
from tessera.plans.weather import parse_weather_lines
from tessera.sources.delimited import parse_delimited

DAY = datetime.timedelta(days=1)


def _day(path):
    return datetime.date.fromisoformat(path.rsplit("/", 1)[1][:10])


def _mean(values):
    return sum(values) / len(values)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def cells(spark, folder):
    """Observations by map cell and day."""
    found = defaultdict(lambda: defaultdict(list))
    for r in parse_weather_lines(spark, folder).collect():
        found[r["x"], r["y"]][_day(r["path"])].append(r)
    return found


def test_weather_before_fires(spark, folder, cells):
    lines = spark.read.parquet(f"{folder}/fire_report_lines.parquet")
    reports = {(r["path"], r["byte_offset"]): r for r in parse_delimited(lines, REPORT_FIELDS, keep=("path", "byte_offset")).collect()}
    rows = history.weather_before_fires(spark, folder).collect()
    assert len(rows) >= len(reports) == len({(r["path"], r["byte_offset"]) for r in rows})
    for row in rows:
        report, day = reports[row["path"], row["byte_offset"]], _day(row["path"])
        days = cells.get((report["x"], report["y"]), {})
        last = max((d for d in days if d < day), default=None)
        seen = days[last] if last else []
        assert (row["x"], row["y"], row["day"], row["obs_day"], row["n"]) == (report["x"], report["y"], day, last, len(seen))
        for m in ("temp", "rh", "wind", "rain"):
            assert row[f"mean_{m}"] == (pytest.approx(_mean([r[m] for r in seen])) if seen else None)


def test_longest_dry_spells(spark, folder, cells):
    expected = set()
    for (x, y), days in cells.items():
        best = (0,)
        for wet, run in itertools.groupby(sorted(days), lambda d: any(r["rain"] > 0 for r in days[d])):
            run = list(run)
            if not wet and (run[-1] - run[0]).days + 1 > best[0]:
                best = ((run[-1] - run[0]).days + 1, run[0], run[-1])
        if best[0]:
            expected.add((x, y, best[1], best[2], best[0]))
    assert {tuple(r) for r in history.longest_dry_spells(spark, folder).collect()} == expected


def test_daily_weather_map(spark, folder, cells):
    means = defaultdict(dict)
    for (x, y), days in cells.items():
        if 1 <= x <= 9 and 2 <= y <= 9:
            for day, seen in days.items():
                means[day][x, y] = (len(seen), *(_mean([r[m] for r in seen]) for m in ("temp", "rh", "wind")))
    rows = history.daily_weather_map(spark, folder).collect()
    assert len(rows) == len({(r["day"], r["x"], r["y"]) for r in rows}) == 72 * len(means)
    for row in rows:
        seen, at = means[row["day"]], (row["x"], row["y"])
        if at not in seen:
            weights = {c: 1 / ((c[0] - at[0]) ** 2 + (c[1] - at[1]) ** 2) for c in seen}
            expected = (0, *(sum(w * seen[c][i] for c, w in weights.items()) / sum(weights.values()) for i in (1, 2, 3)))
        else:
            expected = seen[at]
        assert tuple(row)[3:] == pytest.approx(expected)


def test_wind_regimes(spark, folder):
    stations = defaultdict(lambda: defaultdict(list))
    for r in parse_weather_lines(spark, folder).collect():
        stations[r["path"].split("/")[3]][_day(r["path"])].append(r["wind"])
    found = defaultdict(list)
    for r in history.wind_regimes(spark, folder).collect():
        found[r["station"]].append(r)
    assert set(found) == set(stations)

    def cost(values):
        return sum((v - _mean(values)) ** 2 for v in values)

    for station, days in stations.items():
        dates, periods = sorted(days), sorted(found[station], key=lambda r: r["first_day"])
        if len(dates) > 60:
            continue
        best = [0.0]
        for end in range(1, len(dates) + 1):
            best.append(min(best[a] + (20 if a else 0) + cost([v for d in dates[a:end] for v in days[d]]) for a in range(end)))
        total, covered = 20.0 * (len(periods) - 1), []
        for p in periods:
            inside = [d for d in dates if p["first_day"] <= d <= p["last_day"]]
            values = [v for d in inside for v in days[d]]
            assert (inside[0], inside[-1], len(values)) == (p["first_day"], p["last_day"], p["n"]) and p["mean_wind"] == pytest.approx(_mean(values))
            total += cost(values)
            covered += inside
        assert covered == dates and total == pytest.approx(best[-1], abs=1e-6)


def test_a_moved_sensor_starts_a_new_period():
    wind = [5.0] * 10 + [9.0] * 10
    import numpy as np

    values = np.array(wind)
    ones = np.ones(20)
    assert history._periods(ones, values, values**2, 20.0) == [0, 10]
    assert history._periods(ones, values, values**2, 500.0) == [0]
