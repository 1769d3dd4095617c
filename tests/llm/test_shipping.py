"""Task code must run on executors that do not have this package installed."""

import subprocess
import sys

from pyspark import cloudpickle

from wildclime.llm import hamming_balls, hard_negatives, phrase_scans, simhash, toxicity


def test_task_functions_unpickle_without_the_package():
    functions = [
        *(
            hard_negatives._build_slab_tree,
            hard_negatives._search_tree,
            hard_negatives.MiningConfig(),
        ),
        *(phrase_scans.split_texts, phrase_scans.scan, phrase_scans.tally),
        *(
            hamming_balls._HammingBall,
            simhash._compute_fingerprint,
            toxicity._bigram_containment,
        ),
    ]
    script = "import pickle, sys; sys.modules['wildclime'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script], input=cloudpickle.dumps(functions), check=True
    )
