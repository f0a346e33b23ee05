"""Text tokenization using a Hugging Face ``tokenizers`` file."""

import json
import os
import re
from collections.abc import Callable

import numpy as np
import tiktoken
import tokenizers
from pyspark.sql import SparkSession

from thresher.sources.storage import StoredPath

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

# Pre-tokenization pattern for byte-level BPE. The group lets the regex engine avoid backtracking on words.
BYTE_LEVEL_SPLIT_PATTERN = (
    r"(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"
)
# tiktoken backtracks over whitespace with a limited stack, so texts with whitespace runs this long must bypass it.
LONG_WHITESPACE_THRESHOLD = 100_000


class Tokenizer:
    """A tokenizer definition that is read once and broadcast, so executors do not need the file.

    The broadcast size depends only on the vocabulary. ``path`` is a local file or a URL that Spark can read, and
    defaults to ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
        url = path if "://" in path else f"file://{os.path.abspath(path)}"
        self._definition = spark.sparkContext.broadcast(
            StoredPath(spark, url).read_text()
        )

    def encoder(self) -> Callable[[str], np.ndarray]:
        """Return the encoder for use inside a task. It is cached on the broadcast, which workers reuse across tasks."""
        if not hasattr(self._definition, "encoder"):
            self._definition.encoder = load_encoder(self._definition.value)
        return self._definition.encoder


def load_encoder(definition: str) -> Callable[[str], np.ndarray]:
    """Build a function that encodes a full text to the same ids as ``tokenizers``, without adding special tokens.

    Plain byte-level BPE uses ``tiktoken`` with the same vocabulary, which produces identical ids over three times as
    fast and with far less memory. Texts containing an added token or a very long whitespace run fall back to
    ``tokenizers``.
    """
    hf_tokenizer = tokenizers.Tokenizer.from_str(definition)
    hf_tokenizer.no_truncation()
    hf_tokenizer.no_padding()
    added_tokens = [
        token.content for token in hf_tokenizer.get_added_tokens_decoder().values()
    ]
    ranks = _get_byte_ranks(json.loads(definition))
    fast_encoder = ranks and tiktoken.Encoding(
        "bpe",
        pat_str=BYTE_LEVEL_SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )
    long_whitespace = re.compile(rf"(?<!\s)\s{{{LONG_WHITESPACE_THRESHOLD}}}")

    def encode(text: str) -> np.ndarray:
        if (
            not fast_encoder
            or any(token in text for token in added_tokens)
            or (len(text) >= LONG_WHITESPACE_THRESHOLD and long_whitespace.search(text))
        ):
            return np.array(
                hf_tokenizer.encode(text, add_special_tokens=False).ids, np.uint32
            )
        return fast_encoder.encode_to_numpy(text, disallowed_special=())

    return encode


def _get_byte_ranks(definition: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids, or return None unless this is plain byte-level BPE with ids increasing in merge order."""
    model = definition["model"]
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    unsupported_options = [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    unsupported_options += [
        definition.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    if (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel") or any(
        unsupported_options
    ):
        return None

    # The vocabulary stores printable bytes as themselves and maps the others, in order, to code points from 256 up.
    alphabet = sorted(map(ord, tokenizers.pre_tokenizers.ByteLevel.alphabet()))
    code_point_to_byte = dict(
        enumerate(sorted(set(range(256)) - set(alphabet)), start=256)
    )
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    ids = [model["vocab"][token] for token in merged_tokens]
    if ids != sorted(set(ids)) or any(
        chr(code_point) not in model["vocab"] for code_point in alphabet
    ):
        return None
    tokens = [*map(chr, alphabet), *merged_tokens]
    return {
        token.translate(code_point_to_byte).encode("latin-1"): model["vocab"][token]
        for token in tokens
    }
