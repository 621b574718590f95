import random

from crosscurrent.llm.components import connected_components
from crosscurrent.sources.scratch import workspace
from tests.llm.corpus import components
from tests.support import configured


def test_converges_quickly_on_path_star_and_random_graphs_split_across_tasks(
    spark, monkeypatch
):
    rng = random.Random(1)
    ids = rng.sample(range(-5000, 5000), 900)
    edges = [
        *zip(ids[:299], ids[1:300]),
        *[(max(ids[300:600]), node) for node in ids[300:600]],
        *[(rng.choice(ids[600:]), rng.choice(ids[600:])) for _ in range(200)] * 2,
    ]
    monkeypatch.setattr("crosscurrent.llm.components._EDGES_AT_ONCE", 20)
    small_batch_conf = {
        "adaptive.coalescePartitions.enabled": False,
        "execution.arrow.maxRecordsPerBatch": 20,
    }
    checkpoints = []
    with configured(spark, small_batch_conf), workspace(spark) as checkpoint:
        edges_df = spark.createDataFrame(edges, "a long, b long")
        result = connected_components(
            edges_df, lambda df: checkpoints.append(df) or checkpoint(df)
        ).collect()
    assert sorted(map(tuple, result)) == sorted(
        pair for pair in components(ids, edges).items() if pair[0] != pair[1]
    )
    assert len(checkpoints) <= 14
