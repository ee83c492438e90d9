"""Test that task dependencies are pickled by value, so executors need not install the library."""

import subprocess
import sys

from pyspark import cloudpickle

from tillscope.llm import (
    bpe,
    corpus,
    decontamination,
    embeddings,
    pii,
    shingles,
    toxicity,
)
from tillscope.llm.folding import folding_table
from tillscope.llm.lexicon import ENGLISH_LEXICON, LexiconMatcher
from tillscope.llm.queries import TOKENIZER_FILE
from tillscope.llm.segments import tables


def test_task_functions_unpickle_without_library_installed():
    task_dependencies = [
        *(bpe._encode, bpe._decode, bpe.Vocabulary.from_file(TOKENIZER_FILE)),
        *(
            decontamination._seed_items,
            decontamination._extract_excerpts,
            decontamination._tile_pairs,
        ),
        *(embeddings._encode, embeddings._link_tile),
        *(
            shingles._summarize,
            shingles._pack_shingles,
            shingles._filter_shared_shingles,
            shingles._attach_shingles,
        ),
        *(
            toxicity._normalize_batch,
            toxicity._compute_densities,
            toxicity._score,
            LexiconMatcher(ENGLISH_LEXICON, folding_table()),
        ),
        *(pii._detect_spans, tables(), corpus._release_memory),
    ]
    script = "import pickle, sys; sys.modules['tillscope'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(task_dependencies),
        check=True,
    )
