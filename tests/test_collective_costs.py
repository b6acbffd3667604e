"""Independent documents are shuffled only once, regardless of the number of relinking passes."""

from __future__ import annotations

import random

from linkloom.operators.collective import relink_documents
from linkloom.operators.frames import create_local_df
from tests.costs import measure_shuffle_rows
from tests.support import collect_sorted_rows, settings

DOCUMENTS = 60
MENTIONS = 6
ENTITIES = 30
PASSES = 3


def test_in_task_relinking_matches_reference_with_less_shuffle(spark):
    rng = random.Random(1)
    entities = [f"e{n}" for n in range(ENTITIES)]
    edges = {tuple(rng.sample(entities, 2)) for _ in range(3 * ENTITIES)}
    mention_docs = [
        (f"M{n}", f"d{n // MENTIONS}") for n in range(DOCUMENTS * MENTIONS)
    ] + [("M0", "d1")]
    scores = {
        mid: {"NIL0000": 2.8}
        | {entity: rng.choice([2.0, 4.0]) for entity in rng.sample(entities, 3)}
        for mid, _ in mention_docs
    }

    def select_best_link(mid, current_links):
        doc_ids = {doc for other, doc in mention_docs if other == mid}
        context_entities = {
            current_links[other][1]
            for other, doc in mention_docs
            if doc in doc_ids and other != mid and other in current_links
        }
        related = {
            node
            for edge in edges
            for node, other in (edge, edge[::-1])
            if other in context_entities
        }
        return min(
            (-score - 2 * (entity in related), entity)
            for entity, score in scores[mid].items()
        )

    current_links = initial_links = {mid: select_best_link(mid, {}) for mid in scores}
    for _ in range(PASSES):
        current_links = {mid: select_best_link(mid, current_links) for mid in scores}
    expected = sorted(
        (mid, entity, -score, entity != initial_links[mid][1])
        for mid, (score, entity) in current_links.items()
    )

    link_schema = "mention_id string, entity_id string, score double"
    rows = [
        (mid, initial_links[mid][1], -initial_links[mid][0], doc, mid, mid != "M0")
        for mid, doc in mention_docs
    ]
    tables = (
        create_local_df(
            spark, rows, f"{link_schema}, doc_id string, mid string, is_plain boolean"
        ),
        create_local_df(
            spark,
            [
                (mid, *entity_score)
                for mid in scores
                for entity_score in scores[mid].items()
            ],
            link_schema,
        ),
        create_local_df(spark, edges, "source string, target string"),
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        actual, shuffle_rows = measure_shuffle_rows(
            spark, lambda: collect_sorted_rows(relink_documents(*tables, passes=PASSES))
        )
    join_result, join_shuffle_rows = measure_shuffle_rows(
        spark,
        lambda: collect_sorted_rows(
            relink_documents(*tables, passes=PASSES, long_document=0)
        ),
    )
    assert actual == join_result == expected
    assert shuffle_rows < join_shuffle_rows / 2
