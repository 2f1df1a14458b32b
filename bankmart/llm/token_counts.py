"""Counting subword tokens without moving a single word between tasks.

A byte-level BPE tokenizer first splits a text into pre-tokens and then
encodes each on its own, so a text's token count is the sum over its
pre-tokens.  Their lengths come from two tiers:

* a compact table of frequent pre-tokens.  A BPE vocabulary is by its making
  the list of the most frequent character runs, so the table holds the
  vocabulary entries that occur as whole pre-tokens, whatever the corpus.  It
  is bounded by the vocabulary and broadcast once;
* a cache in each Python worker for the rest, filled by encoding the words
  that a text misses.  It starts over when it reaches its bound.

Nothing is shuffled; a lost executor costs its own tasks only.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator

import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

CACHED_WORDS = 500_000
# White space and numbers as the byte-level split pattern understands them.
SPACE = r"\t-\r \x85\xa0\u2028\u2029\u202f\u205f\u3000"
PRE_TOKEN = (rf"'(?:[stmd]|re|ve|ll)| ?(?:[^\W\d_]+|\d+|(?:[^{SPACE}\w]|_)+)|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
# Characters that this pattern and every version of Unicode class alike: Latin,
# Greek, Cyrillic, kana, Han and Hangul with common punctuation, but no
# fractions or raised digits.  Texts with others go to the tokenizer whole.
SETTLED = (r"\0-\x1b\x20-\xb1\xb4-\xb8\xba\xbb\xbf-\u0557\u2010-\u206f\u20a0-\u20bf\u3000-\u3006\u3008-\u3020"
           r"\u3041-\u3096\u309b-\u30ff\u4e00-\u9fa5\uac00-\ud7a3")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the
    others as the characters from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def word_ranks(definition: str) -> dict[bytes, int] | None:
    """The vocabulary as byte strings with their ranks, or None where merges
    do not follow the order of ids, so that ranks alone do not tell them."""
    model, byte = json.loads(definition)["model"], _byte_of_character()
    pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
    made = [model["vocab"][a + b] for a, b in pairs]
    if any(a >= b for a, b in zip(made, made[1:])):
        return None
    return {bytes(byte[c] for c in w): i for w, i in model["vocab"].items() if all(c in byte for c in w)}


def word_encoder(tokenizer: Tokenizer, ranks: dict[bytes, int] | None) -> Callable[[str], int]:
    """Token counts of single pre-tokens."""
    if ranks is None:
        return lambda word: len(tokenizer.encode(word, add_special_tokens=False).ids)
    encode = tiktoken.Encoding("words", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    return lambda word: len(encode(word))


def frequent_lengths(ranks: dict[bytes, int] | None) -> dict[str, int]:
    """The vocabulary entries that are whole pre-tokens; each is one token."""
    pattern, rare = re.compile(PRE_TOKEN), re.compile(f"[^{SETTLED}]")
    words = (w.decode("utf-8", "ignore") for w in ranks or () if _is_utf8(w))
    return {w: 1 for w in words if pattern.fullmatch(w) and not rare.search(w)}


def _is_utf8(word: bytes) -> bool:
    return word.decode("utf-8", "ignore").encode() == word


def with_token_counts(docs: DataFrame, text_col: str = "text", tokenizer_file: str | None = None,
                      name: str = "n_tokens") -> DataFrame:
    """`docs` with the number of tokens of each whole text in column `name`
    (replacing one of that name), as the tokenizer itself gives it without
    added begin or end tokens, truncation or padding.  A special token's
    string inside a text counts as that one token.  NULL and empty texts
    have 0 tokens.

    `tokenizer_file`: a byte-level BPE tokenizer for the tokenizers library,
    readable by the driver only; executors get its content."""
    with open(tokenizer_file or default_tokenizer(), encoding="utf-8") as f:
        definition = f.read()
    ranks = word_ranks(definition)
    special = [t.content for t in Tokenizer.from_str(definition).get_added_tokens_decoder().values()]
    shared = docs.sparkSession.sparkContext.broadcast((definition, ranks, frequent_lengths(ranks)))

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        content, word_table, frequent = shared.value
        tokenizer = Tokenizer.from_str(content)
        encode = word_encoder(tokenizer, word_table)
        split, rare = re.compile(PRE_TOKEN).findall, re.compile(f"[^{SETTLED}]").search
        cache: dict[str, int] = {}

        def length(text: str | None) -> int:
            if not text:
                return 0
            if any(s in text for s in special) or not text.isascii() and rare(text):
                return len(tokenizer.encode(text, add_special_tokens=False).ids)
            words = split(text)
            rest = [w for w in words if w not in frequent]
            total = len(words) - len(rest)
            for word in rest:
                n = cache.get(word)
                if n is None:
                    if len(cache) >= CACHED_WORDS:
                        cache.clear()
                    n = cache[word] = encode(word)
                total += n
            return total

        for texts in batches:
            yield pd.Series([length(t) for t in texts], dtype="int64")

    return docs.withColumn(name, count(F.col(text_col)))


def utf8_bytes(text: Column) -> Column:
    """Length of a text in UTF-8; 0 for NULL."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
