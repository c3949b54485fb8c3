"""Test the handover from historical logs to topics. The malformed lines are synthetic."""

import pytest

from airtally.jobs import handover
from airtally.sinks import tables
from tests.awkward import NOON
from tests.builders import (
    as_records,
    make_log_df,
    make_lookup_df,
    notify,
)

SHARED, LOGGED, PUBLISHED, NAMELESS = (
    notify(NOON, code) for code in ("100", "200", "210", "999")
)


def test_load_history_rejects_non_empty_store(spark, store):
    store.save(tables.PROVINCES, tables.PROVINCES.empty(spark))
    with pytest.raises(handover.StoreNotEmptyError):
        handover.load_history(
            make_log_df(spark, [SHARED]), make_lookup_df(spark), store
        )
