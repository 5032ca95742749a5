"""Running totals shuffle the event log once; later shuffles move only per-key daily aggregates."""

from datetime import datetime

from basketlens.operators.timelines import compute_prior_totals
from basketlens.sources.scratch import materialize
from tests.support import assert_rows_equal, create_df


def test_prior_totals_do_not_reshuffle_by_timestamp(spark, capsys):
    events = [
        (1, datetime(2024, 1, day, hour), hour) for day in (1, 2) for hour in (1, 1, 5)
    ]
    events_df = materialize(
        create_df(spark, events, "id BIGINT, ts TIMESTAMP_NTZ, amount BIGINT")
    )
    totals_df = compute_prior_totals(
        events_df, ["id"], ["amount"], "own", wanted="amount = 5"
    )
    totals_df.explain()
    shuffles = [
        line
        for line in capsys.readouterr().out.splitlines()
        if "hashpartitioning" in line
    ]
    assert shuffles and not [line for line in shuffles if "ts#" in line]
    assert_rows_equal(
        totals_df,
        [(1, datetime(2024, 1, 1, 5), 2, 2), (1, datetime(2024, 1, 2, 5), 2, 9)],
    )
