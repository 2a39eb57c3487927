import numpy as np

from nearlab.operators.neighbours.batches import answer
from nearlab.operators.neighbours.blocks import Matches


def test_queries_are_deduplicated_across_batches_within_a_task(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 4})
    rows = [(query_id, "", [float(query_id % 3), 1.0]) for query_id in range(30)]
    queries_df = spark.createDataFrame(
        rows, "query long, _group string, features array<double>"
    ).coalesce(1)

    def report_query_count(group, vectors, ps):
        n = len(vectors)
        return [
            Matches(np.arange(n), vectors[:, 0], np.full(n, n), np.zeros(n, np.int32))
        ]

    results = answer(queries_df, [2], lambda group: True, report_query_count).collect()
    actual = sorted(
        (row.query, neighbour.distance, neighbour.id)
        for row in results
        for neighbour in row.neighbours
    )
    assert actual == [(query_id, query_id % 3, 3) for query_id in range(30)]
