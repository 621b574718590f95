"""Validate every query against independent expected results on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from crosscurrent.queries import catalog, models
from tests.expectations import assert_query_result


@pytest.fixture(scope="module")
def runs(spark, request):
    """Run the selected test cases concurrently, since a single query on these small tables leaves most cores idle."""

    def run_query(query, data_dir):
        return query(spark, data_dir).toArrow(), data_dir

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_result
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            (case["data"], case["query"]): pool.submit(
                run_query, case["query"], request.getfixturevalue(case["data"])
            )
            for case in cases
        }


@pytest.mark.parametrize("query", catalog().values(), ids=catalog())
@pytest.mark.parametrize("data", ["sample_folder", "awkward_folder", "empty_folder"])
def test_result(runs, data, query):
    assert_query_result(query, *runs[data, query].result())


@pytest.mark.parametrize("query", [models.crossover_likelihood, models.volume_forecast])
def test_models_meet_holdout_thresholds_with_sufficient_data(spark, data_folder, query):
    assert_query_result(
        query, query(spark, f"{data_folder}/sf0.1").toArrow(), f"{data_folder}/sf0.1"
    )
