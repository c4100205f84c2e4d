"""The live index against a plain replay of the same arrivals. All records are made up."""

from __future__ import annotations

import datetime as dt
import random
import tempfile
from fractions import Fraction

import pytest

from paneltrend.schema import TOPIC_SCHEMA
from paneltrend.sources.topic import read_topic
from paneltrend.streaming import live_index
from tests.test_streaming import DAY0, HEADER, _record, _topic_folder

STORED = "date date, timestamp long, region string, region_name string, home_isolation long, hospitalized long, intensive_care long"


def _fit(points: list[tuple[int, int]]) -> int:
    """The least-squares line through the points, at the last one."""
    n, x0 = len(points), points[-1][0]
    sx, sy = sum(x - x0 for x, _ in points), sum(y for _, y in points)
    sxx, sxy = sum((x - x0) ** 2 for x, _ in points), sum((x - x0) * y for x, y in points)
    spread = n * sxx - sx * sx
    return max(0, int(Fraction(sy * sxx - sx * sxy, spread) if spread else Fraction(sy, n)))


def _replayed(stored: dict, arrivals: list[dict]) -> dict:
    index = dict(stored)
    for rows in arrivals:
        index |= rows
    fitted = {}
    for region, day in index:
        days = sorted(d for r, d in index if r == region and d <= day)[-15:]
        fitted[region, day] = (*index[region, day], _fit([(d, index[region, d][0]) for d in days]))
    return fitted


@pytest.fixture(scope="module")
def case():
    rnd = random.Random(4)
    stored = {(r, d): (rnd.randint(0, 90), "Old") for r in ("01", "02", "77") for d in range(0, 40, 2)}
    arrivals = [{(rnd.choice(["01", "02", "105"]), rnd.randint(0, 45)): (rnd.randint(-5, 90), f"N{i}") for _ in range(6)} for i in range(9)]
    return stored, [*arrivals, arrivals[0]]


def _csv_of(rows: dict) -> str:
    return HEADER + "".join(f"\n{DAY0 + dt.timedelta(days=d)},{int(r)},{name},{v},1,2" for (r, d), (v, name) in rows.items())


def _index(spark, stored: dict) -> str:
    work = tempfile.mkdtemp(prefix="live-")
    rows = [(DAY0 + dt.timedelta(days=d), 0, r, name, 2, v, 1) for (r, d), (v, name) in stored.items()]
    live_index.create_index(spark.createDataFrame(rows, STORED), f"{work}/index")
    return work


def _run(spark, work: str, folder: str, per_trigger: int, deliver=None) -> dict:
    source = read_topic(spark, path=folder + "/*", max_per_trigger=per_trigger)
    query = live_index.run_live_index(source, f"{work}/index", f"{work}/cp", f"{work}/rejects", deliver)
    query.awaitTermination()
    rows = live_index.read_index(spark, f"{work}/index").collect()
    found = {(r.region, (r.date - DAY0).days): (r.hospitalized, r.region_name, r.predicted_hospitalized) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("batches", [1, 3])
def test_any_batching_gives_the_replayed_index(spark, case, batches):
    stored, arrivals = case
    records = [_record(_csv_of(rows), i) for i, rows in enumerate(arrivals)]
    size = -(-len(records) // batches)
    folder = _topic_folder(spark, [records[i : i + size] for i in range(0, len(records), size)])
    assert _run(spark, _index(spark, stored), folder, 1) == _replayed(stored, arrivals)


def test_a_retried_batch_changes_nothing_and_sends_the_same_documents(spark, case):
    stored, arrivals = case
    folder = _topic_folder(spark, [[_record(_csv_of(rows), i) for i, rows in enumerate(arrivals)]])
    work, sent = _index(spark, stored), []

    def deliver(documents):
        sent.append({r.id: r for r in documents.collect()})
        if len(sent) == 1:
            raise RuntimeError("stopped")

    with pytest.raises(Exception, match="stopped"):
        _run(spark, work, folder, 1, deliver)
    assert _run(spark, work, folder, 1, deliver) == _replayed(stored, arrivals)
    assert sent[0] == sent[1] and sent[0]
    assert not any(r.region == "77" for r in sent[0].values())  # no arrival touched this region
    spark.createDataFrame([_record("no table", 99)], TOPIC_SCHEMA).write.parquet(f"{folder}/later")
    assert _run(spark, work, folder, 1) == _replayed(stored, arrivals)


def test_a_batch_reads_the_parts_of_its_regions_only(spark, case):
    work = _index(spark, case[0])
    plan = live_index.read_index(spark, f"{work}/index", [3])._jdf.queryExecution().executedPlan().toString()
    filters = plan.split("PartitionFilters: ")[1].split("]")[0]
    assert "part#" in filters and "3" in filters
