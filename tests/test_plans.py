"""Compare every plan that has reference SQL against DuckDB, on a realistic dataset and an edge-case dataset."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from chatlens.plans import catalog
from tests.comparison import assert_matches_sql

PLANS = catalog()


@pytest.fixture(scope="module")
def comparisons(request, spark, data_root, awkward_dir):
    """Run the selected cases in a thread pool. On tables this small, running serially would leave most cores idle."""
    data_dirs = {"sample": data_root / "sf0.01", "awkward": awkward_dir}

    def compare(name: str, tables: str) -> None:
        result_df = PLANS[name].run(spark.newSession(), str(data_dirs[tables]))
        assert_matches_sql(result_df, data_dirs[tables], PLANS[name].sql)

    cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["name"], case["tables"]): pool.submit(compare, **case)
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward"])
@pytest.mark.parametrize("name", [name for name, plan in PLANS.items() if plan.sql])
def test_plan_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()


def test_every_plan_has_docstring():
    assert [name for name, plan in PLANS.items() if not plan.run.__doc__] == []
