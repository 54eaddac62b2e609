"""How grouping is spread over tasks."""

from adtally import session


def test_grouping_is_dealt_over_more_tasks_as_rows_grow(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 100)
    assert session.tasks_for(spark.range(50)) == 8
    assert session.tasks_for(spark.range(2001)) == 21
