"""Entry point for `python -m ebbroute <job> <data_dir> <output_dir>` and `spark-submit`."""

import sys

from ebbroute.cli import run_named_job

if __name__ == "__main__":
    sys.exit(run_named_job())
