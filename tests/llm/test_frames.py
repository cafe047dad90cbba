import pytest

from chatlens.llm.frames import (
    Workspace,
    bounded_sample,
    clean_labels,
    lean_write,
    deduplicate_by_id,
)
from tests.llm.corpora import collect_by_doc_id, make_df

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.mark.parametrize("step", [1, -1])
def test_deduplicate_by_id_is_independent_of_row_order(spark, step):
    rows = [
        (1, "b", "x"),
        (1, "b", "y"),
        (1, "a", "z"),
        (2, None, "x"),
        (2, None, "y"),
        (None, "c", "x"),
    ]
    docs_df = make_df(spark, rows[::step], "doc_id long, text string, source string")
    docs_df = docs_df.selectExpr("*", "map(source, 1) AS `by.source`")
    deduplicated_df = deduplicate_by_id(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_by_doc_id(deduplicated_df, "text", "source") == {
        1: ("b", "y"),
        2: (None, "y"),
    }


def test_clean_labels_resolves_conflicts_and_drops_invalid_rows(spark):
    labels_df = make_df(
        spark,
        [(1, 0), (1, 1), (2, 0), (2, 7), (3, None), (None, 1)],
        "doc_id long, toxic int",
    )
    assert collect_by_doc_id(clean_labels(labels_df, "toxic"), "label") == {1: 1, 2: 0}


def test_bounded_sample_respects_limit_and_is_independent_of_partitioning(spark):
    single_partition, multi_partition = (
        bounded_sample(spark.range(0, 5_000, 1, n_partitions), "id", 100).collect()
        for n_partitions in (1, 7)
    )
    assert single_partition == multi_partition and len(single_partition) == 100


def test_only_small_tables_are_broadcast(spark):
    stored = Workspace(spark).store(spark.range(3))
    assert stored.size == 3 and stored.lookup() is not stored.rows
    assert stored._replace(size=10**9).lookup() is stored.rows


def test_spark_conf_is_restored_after_failed_write(spark):
    original_value = spark.conf.get(BATCH_SETTING)
    with pytest.raises(OSError), lean_write(spark):
        raise OSError
    assert spark.conf.get(BATCH_SETTING) == original_value
