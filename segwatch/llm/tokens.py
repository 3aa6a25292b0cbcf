"""Token ids of whole texts, with every distinct word encoded only once."""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

#: White space beside a space: there, text cannot be cut before the space without changing its ids.
_LOOSE = r"^ | $|[\s\x0b\x1c-\x1f\x{85}\p{Z}] | [\s\x0b\x1c-\x1f\x{85}\p{Z}]"

#: Letters and the sign or line break after them, which no token joins.  Apostrophes stay, as in "it's".
_HALVES = r"(?s)^(?P<body> ?[0-9A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<rest>[!-&(-/:-@\[-`{-~\n].*)$"

_RUN = 128  # words encoded in one string


def _pick(ids: np.ndarray, lengths: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of the given rows of a table one after another, and the number of ids of each."""
    size = lengths[rows]
    begins = np.cumsum(lengths) - lengths
    at = np.repeat((begins[rows] - (np.cumsum(size) - size)).astype(np.int32), size)
    at += np.arange(len(at), dtype=np.int32)
    return ids.take(at), size


class WordEncoder:
    """Encodes texts with a byte-level BPE tokenizer through a table of known words.

    Such a tokenizer never joins a letter and the single space after it, so a
    text can be cut before each lone space and its pieces encoded apart.  Nor
    does it join a letter and a sign after it, so "word" and "word," share an
    entry of the table.  Texts with other white space beside a space
    are encoded whole, and so are those with special tokens.
    """

    def __init__(self, path: str, most_words: int = 1_000_000) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        added = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.loose = "|".join([_LOOSE, *added])
        spelled = self.tokenizer.get_vocab(with_added_tokens=False)
        self.n_bytes = np.zeros(max(spelled.values(), default=0) + 1, np.int64)  # tokens are spelled with one letter a byte
        self.n_bytes[list(spelled.values())] = [len(t) for t in spelled]
        self.most_words = most_words
        self._forget()

    def _forget(self) -> None:
        self.known = pa.array([], pa.large_string())
        self.lengths = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)
        self.uses = np.zeros(0, np.int64)

    def _keep_used(self) -> None:
        """Forget the words that never came back; all of them if that frees less than half of the table."""
        kept = np.flatnonzero(self.uses > 1)
        if 2 * len(kept) > self.most_words:
            return self._forget()
        self.ids, self.lengths = _pick(self.ids, self.lengths, kept)
        self.known, self.uses = self.known.take(pa.array(kept)), np.ones(len(kept), np.int64)

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the number of ids of each."""
        found = [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.uint32, int(lengths.sum())), lengths

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """``_encode`` for words that each start with a lone space: run together, they take half the time."""
        runs = ["".join(words[i : i + _RUN]) for i in range(0, len(words), _RUN)]
        ids, _ = self._encode(runs)
        if len(ids) and int(ids.max()) < len(self.n_bytes):
            ends = np.cumsum(self.n_bytes[ids])
            wanted = np.cumsum(pc.binary_length(pa.array(words, pa.large_string())).to_numpy().astype(np.int64))
            last = np.minimum(np.searchsorted(ends, wanted), len(ends) - 1)
            if (ends[last] == wanted).all():
                return ids, np.diff(last, prepend=-1)
        return self._encode(words)

    def _numbers(self, pieces: pa.Array) -> np.ndarray:
        """Row of each distinct piece in the word table; new pieces are added."""
        found = pc.index_in(pieces, self.known)
        if len(self.known) + found.null_count > self.most_words:
            self._keep_used()
            found = pc.index_in(pieces, self.known)
        rows = pc.fill_null(found, 0).to_numpy().copy()
        if found.null_count:
            missing = np.flatnonzero(pc.is_null(found).to_numpy(zero_copy_only=False))
            new = pieces.take(pa.array(missing))
            spaced = pc.match_substring_regex(new, "(?s)^ .").to_numpy(zero_copy_only=False)
            order = np.argsort(~spaced, kind="stable")
            new = new.take(pa.array(order))
            words, n = new.to_numpy(zero_copy_only=False).tolist(), int(spaced.sum())
            (ids, lengths), (more, sizes) = self._encode_words(words[:n]), self._encode(words[n:])
            rows[missing[order]] = np.arange(len(self.known), len(self.known) + len(new))
            self.known = pa.concat_arrays([self.known, new])
            self.ids = np.concatenate([self.ids, ids, more])
            self.lengths = np.concatenate([self.lengths, lengths, sizes])
            self.uses = np.concatenate([self.uses, np.zeros(len(new), np.int64)])
        self.uses[rows] += 1
        return rows

    def _word_ids(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct words in a row, and the number of ids of each; what follows its letters is looked up apart."""
        halves = pc.extract_regex(words, _HALVES)
        bodies = pc.coalesce(pc.struct_field(halves, "body"), words)
        rests = pc.fill_null(pc.struct_field(halves, "rest"), "")
        pieces = pa.concat_arrays([bodies, rests]).dictionary_encode()
        rows = self._numbers(pieces.dictionary)[pieces.indices.to_numpy()]
        ids, sizes = _pick(self.ids, self.lengths, rows.reshape(2, -1).T.ravel())
        return ids, sizes.reshape(-1, 2).sum(1)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the number of ids of each (null: none)."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        whole = pc.match_substring_regex(texts, self.loose).to_numpy(zero_copy_only=False)
        cut = pc.split_pattern(pc.if_else(pa.array(whole), "", texts), " ")
        starts = cut.offsets.to_numpy()
        heads = starts[:-1] - starts[0]
        coded = cut.flatten().dictionary_encode()
        words, place = coded.dictionary, coded.indices.to_numpy().copy()
        first_words, first_at = np.unique(place[heads], return_inverse=True)
        place[heads] = len(words) + first_at
        spaced = pc.binary_replace_slice(words, 0, 0, " ")
        ids, size = _pick(*self._word_ids(pa.concat_arrays([spaced, words.take(pa.array(first_words))])), place)
        lengths = np.add.reduceat(size, heads) if len(texts) else np.zeros(0, np.int64)
        return self._with_whole(texts, whole, ids, lengths) if whole.any() else (ids, lengths)

    def _with_whole(
        self, texts: pa.Array, whole: np.ndarray, ids: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Put the ids of the texts that were not cut in their places."""
        apart, sizes = self._encode(texts.filter(pa.array(whole)).to_pylist())
        lengths = lengths.copy()
        lengths[whole] = sizes
        mask = np.repeat(whole, lengths)
        merged = np.empty(len(mask), np.uint32)
        merged[mask], merged[~mask] = apart, ids
        return merged, lengths


@lru_cache(maxsize=2)
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def ship_tokenizer(spark: SparkSession, path: str) -> str:
    """Send a tokenizer file to all executors; ``shipped_encoder`` takes the returned name."""
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def shipped_encoder(name: str) -> WordEncoder:
    """The encoder of a shipped tokenizer file, one per Python worker.

    The tokenizer starts no threads of its own, as Spark runs a worker on every core.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return _encoder(SparkFiles.get(name))
