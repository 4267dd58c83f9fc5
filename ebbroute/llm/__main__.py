"""Run one corpus report on a data folder, and write its result as Parquet."""

import argparse

from ebbroute.llm import queries
from ebbroute.session import build_session

REPORTS = {
    report.__name__: report
    for report in (
        queries.url_verdicts,
        queries.page_texts,
        queries.quality_verdicts,
        queries.language_model_scores,
        queries.near_duplicate_classes,
        queries.embedding_components,
        queries.repeat_removal,
        queries.surrogate_texts,
        queries.bpe_round_trip,
        queries.packed_pieces,
    )
}

if __name__ == "__main__":
    parser = argparse.ArgumentParser(prog="python -m ebbroute.llm", description=__doc__)
    parser.add_argument("report", choices=REPORTS)
    parser.add_argument("data_dir", help="folder with the input tables")
    parser.add_argument("output_dir", help="new folder for the result")
    given = parser.parse_args()
    spark = build_session(f"ebbroute {given.report}")
    REPORTS[given.report](spark, given.data_dir).write.parquet(given.output_dir)
