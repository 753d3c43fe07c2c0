"""Count the tokens of a unigram tokenizer (Kudo, ACL 2018) without materializing them.

An Aho-Corasick automaton finds every vocabulary piece in a word. The Viterbi recurrence then
tracks only the best score and the piece count at each position, so it needs no lattice or
backtracking. Words repeat, so each task caches their counts. No shuffle is required.
"""

import math
import re
from collections.abc import Callable, Iterator, Mapping
from heapq import merge
from operator import itemgetter
from pathlib import Path

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from gridtide.llm.batches import iter_text_bytes
from gridtide.llm.expressions import text
from gridtide.llm.tables import with_fields

MAX_MODEL_BYTES = 64 << 20

# SentencePiece encodes a space as "▁"; an unknown character scores the minimum minus this penalty.
_WORD_PATTERN = re.compile("▁+[^▁]*|[^▁]+")
_UNKNOWN_PENALTY = 10.0
# When appended to a model file, this protocol buffer field disables the normalizer settings
# add_dummy_prefix and remove_extra_whitespaces.
_PRESERVE_WHITESPACE_SPEC = bytes.fromhex("1a04 1800 2000")

_MAX_CACHED_WORDS = 600_000
_MAX_CACHED_WORD_LENGTH = 32


class _TokenCountCache(dict):
    """Size-bounded cache of token counts, keyed by word."""

    def __init__(self, count_word: Callable[[str], int]):
        super().__init__()
        self._count_word = count_word

    def total(self, words: list[str]) -> int:
        return sum(map(self.__getitem__, words))

    def __missing__(self, word: str) -> int:
        n_tokens = self._count_word(word)
        if len(self) >= _MAX_CACHED_WORDS:
            self.clear()
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = n_tokens
        return n_tokens


class UnigramCounter:
    """Counts the pieces in the highest-scoring segmentation of normalised text.

    At each position, ties go to the path with the longest last piece. An out-of-vocabulary character
    may be treated as unknown. With ``byte_fallback`` it counts as one token per UTF-8 byte;
    otherwise a run of such characters counts as one token. Scores accumulate in double precision.
    """

    def __init__(self, scores: Mapping[str, float], byte_fallback: bool):
        self._pieces = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._pieces.add_word(piece, (len(piece), score))
        self._pieces.make_automaton()
        self._letters = frozenset(piece for piece in scores if len(piece) == 1)
        self._unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        self._byte_fallback = byte_fallback
        self._joins_words = "▁" not in scores or any(
            "▁" in piece.lstrip("▁") for piece in scores
        )

    @classmethod
    def of_model(cls, model: SentencePieceProcessor) -> "UnigramCounter":
        """Build a counter from a SentencePiece model's pieces and scores, excluding special pieces."""
        ids = list(range(model.get_piece_size()))
        special_checks = (
            model.is_unknown,
            model.is_control,
            model.is_unused,
            model.is_byte,
        )
        is_special = map(any, zip(*(check(ids) for check in special_checks)))
        vocab = zip(model.id_to_piece(ids), model.get_score(ids), is_special)
        scores = {piece: score for piece, score, special in vocab if not special}
        return cls(scores, byte_fallback=any(map(model.is_byte, ids)))

    def words(self, normalised: str) -> list[str]:
        """Split text into words to count independently, unless a token could span two words."""
        return [normalised] if self._joins_words else _WORD_PATTERN.findall(normalised)

    def count(self, word: str) -> int:
        """Return the number of tokens in a word or any longer text."""
        # Matches are ordered by end position, longest first, so only a higher score replaces a path.
        matches = self._pieces.iter(word)
        if not self._letters.issuperset(word):
            matches = self._with_unknown_letters(word, matches)
        # Index -1 represents the empty prefix.
        best_scores = [-math.inf] * len(word) + [0.0]
        counts = [0] * len(best_scores)
        unknown_ends = set()
        for end, (length, score) in matches:
            if length:
                score += best_scores[end - length]
                if score > best_scores[end]:
                    best_scores[end], counts[end] = score, counts[end - length] + 1
            elif score + best_scores[end - 1] > best_scores[end]:
                is_run_start = end - 1 not in unknown_ends
                n_tokens = (
                    len(word[end].encode()) if self._byte_fallback else is_run_start
                )
                best_scores[end], counts[end] = (
                    score + best_scores[end - 1],
                    counts[end - 1] + n_tokens,
                )
                unknown_ends.add(end)
        return counts[len(word) - 1]

    def _with_unknown_letters(
        self, word: str, matches: Iterator[tuple]
    ) -> Iterator[tuple]:
        """Add a match of length 0 for each unknown character, after the pieces that end there."""
        unknown_matches = (
            (position, (0, self._unknown_score))
            for position, char in enumerate(word)
            if char not in self._letters
        )
        return merge(matches, unknown_matches, key=itemgetter(0))


def count_tokens(
    docs: DataFrame, model_path: str, *, checked: bool = False
) -> DataFrame:
    """Add ``n_tokens`` to every row, using the SentencePiece model file at ``model_path``.

    Texts are normalised by the model's rules, and its pieces and scores are read as a unigram
    vocabulary; see `UnigramCounter`. BOS and EOS tokens are not counted. The file only needs to be
    readable on the driver, and must not exceed `MAX_MODEL_BYTES`.

    With ``checked``, also add ``n_model_tokens``, SentencePiece's own count. For a unigram model
    this validates ``n_tokens``. For a BPE model it shows how far score-based segmentation differs
    from merge-based segmentation.

    Null and empty texts have 0 tokens. Rows are counted independently and never truncated, so
    duplicate rows get equal counts, ids may be null, and empty input gives empty output. Existing
    columns with the output names are replaced.
    """
    path = Path(model_path)
    if path.stat().st_size > MAX_MODEL_BYTES:
        raise ValueError(f"{path} is larger than {MAX_MODEL_BYTES} bytes")
    model_broadcast = docs.sparkSession.sparkContext.broadcast(path.read_bytes())
    output_cols = ["n_tokens", "n_model_tokens"] if checked else ["n_tokens"]

    @F.arrow_udf(", ".join(f"{name} LONG" for name in output_cols))
    def viterbi_counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = SentencePieceProcessor(model_proto=model_broadcast.value)
        word_tokenizer = SentencePieceProcessor(
            model_proto=model_broadcast.value + _PRESERVE_WHITESPACE_SPEC
        )
        unigram = UnigramCounter.of_model(model)
        counters = [_TokenCountCache(unigram.count)]
        if checked:
            counters.append(
                _TokenCountCache(lambda word: len(word_tokenizer.encode(word)))
            )

        def count_doc_tokens(content: bytes) -> list[int]:
            words = unigram.words(model.normalize(content.decode(errors="replace")))
            return [counter.total(words) for counter in counters]

        for batch in batches:
            yield pa.StructArray.from_arrays(
                list(zip(*map(count_doc_tokens, iter_text_bytes(batch)))), output_cols
            )

    return with_fields(docs, viterbi_counts(text()), output_cols)
