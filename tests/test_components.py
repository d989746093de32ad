"""Connected components: memory of a task, and results when its links are taken run by run."""

from __future__ import annotations

import pyarrow as pa

from querylens.operators import components


def test_a_task_hands_on_links_before_it_has_read_all(spark):
    read = []

    def batches():
        for i in range(60):
            read.append(i)
            numbers = range(i * 5000, (i + 1) * 5000)
            yield pa.RecordBatch.from_arrays([pa.array([2 * n + 1 for n in numbers]), pa.array([2 * n for n in numbers])], ["node", "root"])

    found = components._contract(batches())
    first = next(found)
    assert len(read) < 30
    assert first.num_rows + sum(b.num_rows for b in found) == 300_000


def test_a_chain_longer_than_a_run_is_one_component(spark):
    n = 2 * components.NODES_AT_ONCE + 10
    links = spark.range(1, n).selectExpr("id AS node", "id - 1 AS root").coalesce(1)
    found = components.connected_components(links)
    assert found.where("component = 0").count() == found.count() >= n - 1
