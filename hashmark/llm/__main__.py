"""Entry point for ``python -m hashmark.llm``, with one subcommand per corpus job."""

import argparse

from hashmark import cli
from hashmark.llm import jobs

JOBS = (
    jobs.line_dedup,
    jobs.exact_dedup,
    jobs.jaccard_join,
    jobs.jaccard_link_counts,
    jobs.substring_dedup,
    jobs.lm_scoring,
    jobs.language_id,
    jobs.decontamination,
    jobs.secret_scan,
    jobs.url_filter,
    jobs.bpe_round_trip,
)

if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        prog="hashmark.llm", description="Text corpus jobs on Spark."
    )
    cli.add_job_subcommands(parser, JOBS)
    cli.main(parser=parser)
