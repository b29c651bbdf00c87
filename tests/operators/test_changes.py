from hypothesis import given
from hypothesis import strategies as st

from chronoloom.operators.changes import capture_changes, diff_rows
from tests.support import bag, create_df

STATES = st.dictionaries(
    st.integers(0, 12), st.sampled_from(["a", "b", "", None]), min_size=4
)
SCHEMA = "id long, status string"


@given(before=STATES, after=STATES)
def test_replaying_captured_changes_reproduces_new_snapshot(spark, before, after):
    changes_df = capture_changes(
        create_df(spark, before.items(), SCHEMA),
        create_df(spark, after.items(), SCHEMA),
        ["id"],
    )
    state = dict(before)
    for key, status, operation in changes_df.collect():
        assert (operation == "I") == (key not in state)
        if operation == "D":
            assert state.pop(key) == status
        else:
            assert (key, status) not in state.items()
            state[key] = status
    assert state == after


@given(before=STATES, after=STATES)
def test_diff_rows_matches_set_differences(spark, before, after):
    changes_df = diff_rows(
        create_df(spark, [*before.items()] * 2, SCHEMA),
        create_df(spark, after.items(), SCHEMA),
    )
    inserts = [("insert", *row) for row in after.items() - before.items()]
    deletes = [("delete", *row) for row in before.items() - after.items()]
    assert bag(changes_df) == bag(inserts + deletes)
