"""Running counts of a stream, kept as increments and snapshots."""

from __future__ import annotations

from collections import Counter

from querylens.streaming.batches import add_counts, batch_ids, current_counts, latest_batch, write_once


def counts_of(spark, words):
    return spark.createDataFrame(sorted(Counter(words).items()), "word string, cnt bigint")


def as_dict(rows):
    return {r["word"]: r["cnt"] for r in rows.collect()}


def test_current_counts_read_a_bounded_part_of_the_history(spark, tmp_path):
    root, seen = str(tmp_path / "counts"), Counter()
    for batch in range(11):
        words = ["all", f"only{batch}", f"third{batch % 3}"]
        seen.update(words)
        add_counts(counts_of(spark, words).coalesce(1), root, batch, "word string", snapshot_every=3)
        now = current_counts(spark, root, "word string")
        assert as_dict(now) == seen
        folders = {name.rsplit("/", 2)[1] for name in now.inputFiles()}
        assert len(folders) <= 3  # one snapshot and fewer than three increments
    assert batch_ids(spark, f"{root}/snapshots") == [2, 5, 8]


def test_a_batch_run_again_changes_nothing(spark, tmp_path):
    root = str(tmp_path / "counts")
    for batch in (0, 1, 1, 2, 2):
        add_counts(counts_of(spark, ["a", f"b{batch}"]), root, batch, "word string", snapshot_every=2)
    assert as_dict(current_counts(spark, root, "word string")) == {"a": 3, "b0": 1, "b1": 1, "b2": 1}


def test_a_stop_before_the_snapshot_is_made_up_for(spark, tmp_path):
    root = str(tmp_path / "counts")
    add_counts(counts_of(spark, ["a"]), root, 0, "word string", snapshot_every=2)
    write_once(counts_of(spark, ["a"]), f"{root}/increments/batch_id=1")  # stopped right after its increment
    add_counts(counts_of(spark, ["a"]), root, 1, "word string", snapshot_every=2)
    assert batch_ids(spark, f"{root}/snapshots") == [1]
    assert as_dict(current_counts(spark, root, "word string")) == {"a": 2}


def test_before_the_first_batch_there_are_no_rows(spark, tmp_path):
    assert current_counts(spark, str(tmp_path), "word string").count() == 0
    assert latest_batch(spark, str(tmp_path), "word string, cnt bigint").count() == 0


def test_the_newest_batch_counts_by_number_not_by_name(spark, tmp_path):
    for batch in (9, 10):
        write_once(counts_of(spark, [f"w{batch}"]), f"{tmp_path}/batch_id={batch}")
    assert as_dict(latest_batch(spark, str(tmp_path), "word string, cnt bigint")) == {"w10": 1}
