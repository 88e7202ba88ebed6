"""The latest-state fold against a brute-force Python reading of the rules."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import frames
from brute import STAMPS, AMOUNTS, brute_force_curate
from tidemark.operators.curate import curate_orders

event_rows = st.lists(
    st.tuples(
        st.sampled_from(["o-1", "o-2", "o-3", None]),
        st.sampled_from(["c-1", "c-2", "C-1", None]),
        st.sampled_from(STAMPS),
        st.sampled_from(["CREATED", "SHIPPED", "CANCELLED", "shipped", None]),
        st.sampled_from(AMOUNTS),
    ),
    min_size=0,
    max_size=12,
)
customer_rows = st.lists(
    st.tuples(
        st.sampled_from(["c-1", "c-2", "C-1"]),
        st.sampled_from(["Alder", "alder", "Birch", None]),
        st.sampled_from(["SMB", "Enterprise", None]),
    ),
    max_size=5,
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(events=event_rows, customers=customer_rows)
def test_fold_matches_brute_force(spark, events, customers):
    got = curate_orders(frames.events(spark, events), frames.customers(spark, customers)).collect()
    got = sorted((tuple(r) for r in got), key=repr)
    assert got == brute_force_curate(events, customers)
