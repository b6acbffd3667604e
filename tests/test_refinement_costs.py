"""Features used to evaluate a rule per distinct mention text are not shuffled with the individual mentions."""

from __future__ import annotations

from hashlib import sha256

from linkloom.plans import refinement
from tests.costs import measure_shuffle_bytes
from tests.support import collect_sorted_rows

N_TYPES = 2000


def test_entity_types_are_not_shuffled_after_computing_penalties(spark, inputs):
    types = [
        "/time/event",
        *(sha256(str(n).encode()).hexdigest() for n in range(N_TYPES)),
    ]
    data_dir = inputs(
        mention=[("M1", "S1", "d", "Pell")],
        entity=[("e", "Pell")],
        entity_feature=[("e", "type", raw_type) for raw_type in types],
    )
    links_df = refinement.excluded_type_links(spark, data_dir)
    actual, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: collect_sorted_rows(links_df)
    )
    assert actual == [("M1", "e", "no_time_event")]
    assert shuffle_bytes < sum(map(len, types)) / 10
