"""Run a streaming job from the command line.

    python -m cohortlens.streaming.run same-region --source DIR --out DIR --checkpoint DIR
    python -m cohortlens.streaming.run out-degree --source DIR --out DIR --checkpoint DIR
    python -m cohortlens.streaming.run evaluation-cells --source DIR --out DIR --checkpoint DIR
    python -m cohortlens.streaming.run doctor-profiles --source DIR --out DIR --checkpoint DIR
    python -m cohortlens.streaming.run specialist-profiles --source DIR --out DIR --checkpoint DIR
    python -m cohortlens.streaming.run referral-windows --source DIR --out DIR --checkpoint DIR

``--source`` is a folder (or glob) where Parquet files arrive. By default the job
keeps running and starts a micro-batch whenever new files are found;
``--available-now`` processes the files present and stops. Restarting with the same ``--checkpoint``
resumes where the last run stopped.
"""

from __future__ import annotations

import argparse

from cohortlens.session import build_session
from cohortlens.streaming import (evaluation_stream, profile_upsert, referral_streams,
                                  referral_windows)

STARTERS = {
    "same-region": lambda s, a, now, m: referral_streams.run_same_region_stream(
        s, a.source, a.out, a.checkpoint, now, m),
    "out-degree": lambda s, a, now, m: referral_streams.run_out_degree_stream(
        s, a.source, a.out, a.checkpoint, now, m),
    "evaluation-cells": lambda s, a, now, m: evaluation_stream.run_tally_stream(
        s, a.source, a.out, a.checkpoint, now, m),
    "doctor-profiles": lambda s, a, now, m: profile_upsert.run_profile_upsert(
        s, a.source, a.out, a.checkpoint, "doctor", now, m),
    "specialist-profiles": lambda s, a, now, m: profile_upsert.run_profile_upsert(
        s, a.source, a.out, a.checkpoint, "specialist", now, m),
    "referral-windows": lambda s, a, now, m: referral_windows.run_referral_windows(
        s, a.source, a.out, a.checkpoint, now, m),
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cohortlens.streaming.run")
    parser.add_argument("job", choices=sorted(STARTERS))
    parser.add_argument("--source", required=True)
    parser.add_argument("--out", required=True)
    parser.add_argument("--checkpoint", required=True)
    parser.add_argument("--available-now", action="store_true")
    parser.add_argument("--max-files-per-trigger", type=int, default=None)
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session(f"cohortlens-stream-{args.job}", master=args.master)
    query = STARTERS[args.job](spark, args, args.available_now, args.max_files_per_trigger)
    query.awaitTermination()


if __name__ == "__main__":
    main()
