"""`spark-submit` entry point for the evacuation job, which takes seven arguments."""

import sys

from ebbroute.cli import evacuate

if __name__ == "__main__":
    sys.exit(evacuate())
