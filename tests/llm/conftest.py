import pytest

from ebbroute.llm import frames
from ebbroute.workspace import stage_table


@pytest.fixture
def plans_until(monkeypatch, capsys):
    """Provide a function that returns the physical plans of a result and its staged tables."""

    def explain_and_stage(df):
        df.explain()
        return stage_table(df)

    def get_plans(result_df) -> str:
        result_df.explain()
        return capsys.readouterr().out

    monkeypatch.setattr(frames, "stage_table", explain_and_stage)
    return get_plans
