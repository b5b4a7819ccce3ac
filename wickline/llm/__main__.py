"""Run a ready-made text job over a folder of tables, and save its result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from wickline.llm import jobs
from wickline.session import build_session

JOBS = {
    job.__name__: job
    for job in (
        jobs.page_texts,
        jobs.toxicity_scores,
        jobs.predicted_languages,
        jobs.language_model_scores,
        jobs.document_fingerprints,
        jobs.near_duplicates,
        jobs.benchmark_contamination,
        jobs.token_counts,
        jobs.stored_token_ids,
        jobs.packed_sequences,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="wickline.llm",
        description=__doc__,
        epilog="\n".join(f"{name:25}{job.__doc__}" for name, job in JOBS.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS, metavar="job")
    parser.add_argument("data_dir", help="a folder of tables called NAME.parquet")
    parser.add_argument("result", help="a new folder")
    parser.add_argument("--master", help="the cluster, unless spark-submit names it")
    args = parser.parse_args(argv)
    spark = build_session(master=args.master)
    JOBS[args.job](spark, args.data_dir).write.parquet(args.result)


if __name__ == "__main__":
    main()
