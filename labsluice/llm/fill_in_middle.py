"""Rearrange documents for fill-in-the-middle training.

A text is cut in three, and its parts are written in another order between
markers, so that a model learns to write a middle from what surrounds it. Cuts
fall between tokens: runs of ASCII letters, and all other characters by
themselves.

The cuts are found with a wavelet matrix over the texts' character classes. A
rank query counts a class up to any place; the ranks of the classes that open a
token add up to the number of tokens begun there, and bisection on that number
gives the place of a cut. All texts of a batch share one matrix, so each step
of the bisection serves them all. Cutting, marking and restoring are column
functions.

A document's cuts and form follow from the SHA-256 of its id and the seed, so
reruns agree.

Defined results for odd input: a null text is empty, and an empty text stays
plain; a text that holds a marker stays plain too; a null id counts as an empty
one; repeated rows give repeated results; other columns play no part. An empty
table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labsluice.session import ship_package

#: Character classes; all but the first open a token.
INSIDE, WORD, SPACE, OTHER = range(4)
TOKEN_STARTS = (WORD, SPACE, OTHER)
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

_CHARS_AT_ONCE = 1 << 22     # texts are gathered up to this many characters; a longer one is alone
_SLICE = 1 << 20             # characters classified at a time


class Bits:
    """A row of bits that counts the ones before any place."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.zeros(len(bits) // 64 + 1, "<u8")
        self.words.view("u1")[:len(packed)] = packed
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype="i8")])

    def ones(self, ends: np.ndarray) -> np.ndarray:
        word = ends >> 6
        low = (np.uint64(1) << (ends & 63).astype("u8")) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & low)


class WaveletMatrix:
    """Counts each of a few symbols before any place of a sequence.

    Each level holds one bit of every symbol, highest first; below it come the
    symbols whose bit is 0, then those whose bit is 1, both in their old order.
    """

    def __init__(self, symbols: np.ndarray, levels: int = 2):
        self.levels: list[tuple[int, Bits, int]] = []
        for bit in reversed(range(levels)):
            ones = (symbols >> bit & 1).astype(bool)
            self.levels.append((bit, Bits(ones), len(symbols) - int(np.count_nonzero(ones))))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: int, ends: np.ndarray) -> np.ndarray:
        """How often ``symbol`` stands before each of ``ends``."""
        first, last = np.zeros(1, "i8"), ends
        for bit, bits, zeros in self.levels:
            a, b = bits.ones(first), bits.ones(last)
            first, last = (zeros + a, zeros + b) if symbol >> bit & 1 else (first - a, last - b)
        return last - first

    def starts(self, classes: Sequence[int], ends: np.ndarray) -> np.ndarray:
        """How many symbols of any of ``classes`` stand before each of ``ends``."""
        return sum(self.rank(c, ends) for c in classes)


def character_classes(text: str) -> np.ndarray:
    """The class of each code point of a text."""
    out = np.empty(len(text), "u1")
    after_letter = False
    for i in range(0, len(text), _SLICE):
        codes = np.frombuffer(text[i:i + _SLICE].encode("utf-32-le"), "<u4")
        letter = (codes | 32) - np.uint32(97) < 26
        begins = letter & ~np.concatenate([[after_letter], letter[:-1]])
        space = (codes == 32) | (codes - np.uint32(9) < 5)
        out[i:i + len(codes)] = np.select([begins, letter, space], [WORD, INSIDE, SPACE], OTHER)
        after_letter = bool(letter[-1])
    return out


def _gathered(texts: Sequence[str]) -> Iterator[range]:
    """Runs of texts that are short enough together to share a matrix."""
    first = size = 0
    for i, text in enumerate(texts):
        if i > first and size + len(text) > _CHARS_AT_ONCE:
            yield range(first, i)
            first, size = i, 0
        size += len(text)
    if first < len(texts):
        yield range(first, len(texts))


def find_cuts(texts: Sequence[str], draws: np.ndarray,
              classes: Sequence[int] = TOKEN_STARTS) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of each text, and the places where its middle begins and ends.

    ``draws`` has two numbers per text: modulo one more than its tokens, they
    are the numbers of tokens before the two cuts, the smaller one first.
    """
    tokens, cuts = np.empty(len(texts), "i8"), np.empty((len(texts), 2), "i8")
    for run in _gathered(texts):
        matrix = WaveletMatrix(np.concatenate([character_classes(texts[i]) for i in run]))
        ends = np.cumsum([len(texts[i]) for i in run])
        begins = np.concatenate([[0], ends[:-1]])
        before = matrix.starts(classes, begins)
        n = matrix.starts(classes, ends) - before
        wanted = np.sort(draws[run.start:run.stop] % (n + 1)[:, None], axis=1) + before[:, None]
        # The last place that no more than the wanted number of tokens begin before.
        low, high = (np.repeat(x[:, None], 2, axis=1) for x in (begins, ends))
        while (low < high).any():
            mid = (low + high + 1) // 2
            fits = matrix.starts(classes, mid.ravel()).reshape(mid.shape) <= wanted
            low, high = np.where(fits, mid, low), np.where(fits, high, mid - 1)
        tokens[run.start:run.stop], cuts[run.start:run.stop] = n, low - begins[:, None]
    return tokens, cuts


def _cuts(text: pd.Series, a: pd.Series, b: pd.Series) -> pd.DataFrame:
    tokens, cuts = find_cuts(text.tolist(), np.column_stack([a, b]).astype("i8"))
    return pd.DataFrame({"n": tokens, "first": cuts[:, 0], "second": cuts[:, 1]})


def rearrange(docs: DataFrame, plain_percent: int = 10, suffix_first_percent: int = 20,
              seed: str = "1") -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, text``: every document in its training form.

    ``form`` is ``plain`` (the text as it is), ``psm`` (prefix, suffix, middle) or ``spm``
    (suffix, prefix, middle); ``n`` counts the tokens. About ``plain_percent`` of the documents
    stay plain, and ``suffix_first_percent`` of the others begin with the suffix.
    """
    ship_package(docs.sparkSession)
    cuts = F.pandas_udf(_cuts, "n long, first long, second long")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)

    def draw(i: int) -> Column:
        return F.conv(F.substring("_digest", 8 * i + 1, 8), 16, 10).cast("long")

    found = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), digest.alias("_digest"))
             .withColumn("_cuts", cuts("text", draw(0), draw(1))))
    text, first, second = F.col("text"), F.col("_cuts.first"), F.col("_cuts.second")
    plain = (text == "") | text.rlike("<[PSM]>") | (draw(2) % 100 >= 100 - plain_percent)
    form = F.when(plain, "plain").when(draw(3) % 100 < suffix_first_percent, "spm").otherwise("psm")

    def part(start: Column, end: Column) -> Column:
        return F.substring(text, (start + 1).cast("int"), (end - start).cast("int"))

    prefix, middle = part(F.lit(0), first), part(first, second)
    suffix = part(second, F.length(text).cast("long"))
    out = (F.when(F.col("form") == "plain", text)
           .when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
           .otherwise(F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle)))
    cut = F.col("form") != "plain"
    return found.withColumn("form", form).select(
        "doc_id", F.col("_cuts.n").alias("n"), "form", F.when(cut, first).alias("prefix_chars"),
        F.when(cut, second - first).alias("middle_chars"), out.alias("text"))


def restore(text: Column, form: Column) -> Column:
    """The document's own text, from its training form."""
    part = F.split(text, "<[PSM]>", 4)
    return (F.when(form == "plain", text)
            .when(form == "psm", F.concat(F.get(part, 1), F.get(part, 3), F.get(part, 2)))
            .otherwise(F.concat(F.get(part, 2), F.get(part, 3), F.get(part, 1))))
