"""A word-level BPE tokenizer implemented as a deterministic transducer that emits token counts.

The machine consumes NFC-normalized characters. Its state holds the character class of the current
word and one *thread* per candidate start position of the current token. A thread is a tuple of the
previous token, the vocabulary trie node reached by the bytes since that position, and the token
count up to that position. BPE produces the unique segmentation in which no two adjacent tokens
would have merged differently (Berglund and van der Merwe, 2023), so exactly one thread can end a
token at any byte. Counts shared by all threads are emitted, which keeps the state space finite.
"""

import json
import math
from functools import lru_cache

from tokenizers import Tokenizer, normalizers

type Threads = tuple[tuple[int, int, int], ...]
type State = tuple[str, Threads]

SPACE, LETTER, DIGIT, OTHER = " ", "a", "0", "!"
START_STATE: State = (SPACE, ())

CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
WORD_PATTERN = "|".join([*CONTRACTIONS, r"[\p{L}]+", r"[\p{N}]", r"[^\s\p{L}\p{N}]+"])

_NO_TOKEN, _ROOT = -1, 0
_NEW_WORD: Threads = ((_NO_TOKEN, _ROOT, 0),)


class TokenMachine:
    """State transition function for the tokenizer defined by ``tokenizer_json``."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        validate_tokenizer_config(config)
        self._splitter = Tokenizer.from_str(tokenizer_json).pre_tokenizer
        self._lowercase = normalizers.Lowercase()
        self.lowered = lru_cache(maxsize=2**16)(self._lowered)

        model = config["model"]
        vocabulary = model["vocab"]
        suffix = model["end_of_word_suffix"]
        self._ranks: dict[tuple[int, int], int] = {}
        self._merges: dict[int, tuple[int, int, int]] = {}
        self._children: dict[int, int] = {}
        self._inner_tokens: dict[int, int] = {}
        self._last_tokens: dict[int, int] = {}
        for symbol in _BYTE_DECODER:
            for token in (symbol, symbol + suffix):
                self._add_token(
                    token, suffix, vocabulary[token], (-1, _NO_TOKEN, _NO_TOKEN)
                )
        for rank, pair in enumerate(model["merges"]):
            token = "".join(pair)
            left = vocabulary[pair[0]]
            right = vocabulary[pair[1]]
            if (
                left in self._merges
                and right in self._merges
                and self._stay_apart(left, right)
            ):
                self._add_token(token, suffix, vocabulary[token], (rank, left, right))
            self._ranks[left, right] = rank

    def step(self, state: State, char: str) -> tuple[State, int]:
        """Consume ``char`` and return the next state and the number of tokens emitted."""
        emitted = 0
        for lower, char_class in self.lowered(char):
            state, count = self._read(state, lower, char_class)
            emitted += count
        return state, emitted

    def first_word_end(self, text: str) -> int | None:
        """Return the index of the first word boundary that holds for any prior state, or None."""
        prev_class = OTHER
        for index, char in enumerate(text):
            lowered = self.lowered(char)
            if (
                prev_class == DIGIT
                or lowered[0][1] == SPACE
                or prev_class == LETTER != lowered[0][1]
            ):
                return index
            prev_class = lowered[-1][1]
        return None

    def _lowered(self, char: str) -> list[tuple[str, str]]:
        """Lowercase ``char`` into one or more (character, character class) pairs."""
        return [
            (lower, self._kind(lower)) for lower in self._lowercase.normalize_str(char)
        ]

    def _kind(self, char: str) -> str:
        """Classify ``char`` using the pre-tokenizer itself to avoid Unicode version mismatches."""
        num_words = len(self._splitter.pre_tokenize_str(2 * char))
        if num_words != 1:
            return DIGIT if num_words else SPACE
        return (
            LETTER if len(self._splitter.pre_tokenize_str("a" + char)) == 1 else OTHER
        )

    def _read(self, state: State, char: str, char_class: str) -> tuple[State, int]:
        mode, threads = state
        if mode[0] == "'":
            return self._read_after_apostrophe(mode + char, char_class)
        emitted = 0
        if char_class != mode or char_class in (SPACE, DIGIT):
            emitted = self._finish(threads)
            threads = _NEW_WORD
            if char_class == SPACE:
                return START_STATE, emitted
            if char == "'":
                return ("'", ()), emitted
        threads, count = self._extend(threads, char)
        return (char_class, threads), emitted + count

    def _read_after_apostrophe(self, buffer: str, last_class: str) -> tuple[State, int]:
        """Buffer a word that starts with an apostrophe while it could still be a contraction."""
        if buffer in CONTRACTIONS:
            threads, emitted = self._extend(_NEW_WORD, buffer)
            return START_STATE, emitted + self._finish(threads)
        if any(contraction.startswith(buffer) for contraction in CONTRACTIONS):
            return (buffer, ()), 0
        threads, emitted = self._extend(_NEW_WORD, "'")
        state = (OTHER, threads)
        letters = [(letter, LETTER) for letter in buffer[1:-1]]
        for char, char_class in [*letters, (buffer[-1], last_class)]:
            state, count = self._read(state, char, char_class)
            emitted += count
        return state, emitted

    def _extend(self, threads: Threads, text: str) -> tuple[Threads, int]:
        for byte in text.encode():
            active_threads = [
                (prev_token, child, count)
                for prev_token, node, count in threads
                if (child := self._children.get(node << 8 | byte))
            ]
            token, count = self._ending(active_threads, self._inner_tokens)
            threads = (*active_threads, (token, _ROOT, count))
        min_count = min(count for _, _, count in threads)
        return (
            tuple(
                (prev_token, node, count - min_count)
                for prev_token, node, count in threads
            ),
            min_count,
        )

    def _finish(self, threads: Threads) -> int:
        return self._ending(threads, self._last_tokens)[1] if threads else 0

    def _ending(
        self, threads: Threads, tokens_by_node: dict[int, int]
    ) -> tuple[int, int]:
        """Return the token that ends at the current byte and the token count including it."""
        for prev_token, node, count in threads:
            token = tokens_by_node.get(node)
            if token is not None and (
                prev_token == _NO_TOKEN or self._stay_apart(prev_token, token)
            ):
                return token, count + 1
        raise ValueError(
            "the tokenizer's merges are not in the order in which they were learned"
        )

    def _stay_apart(self, left: int, right: int) -> bool:
        """Check that no merge crosses the token boundary by undoing merges, latest first."""
        rank_limit = math.inf
        while self._ranks.get((left, right), rank_limit) >= rank_limit:
            left_rank, _, left_tail = self._merges[left]
            right_rank, right_head, _ = self._merges[right]
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_tail
            elif right_rank >= 0:
                rank_limit, right = right_rank + 1, right_head
            else:
                return True
        return False

    def _add_token(
        self, token: str, suffix: str, token_id: int, merge: tuple[int, int, int]
    ) -> None:
        node = _ROOT
        for symbol in token.removesuffix(suffix):
            node = self._children.setdefault(
                node << 8 | _BYTE_DECODER[symbol], len(self._children) + 1
            )
        (self._last_tokens if token.endswith(suffix) else self._inner_tokens)[
            node
        ] = token_id
        self._merges[token_id] = merge


def validate_tokenizer_config(config: dict) -> None:
    """Raise ``ValueError`` if the tokenizer's normalizer or pre-tokenizer is unsupported."""
    normalizer_types = [
        step["type"] for step in (config["normalizer"] or {}).get("normalizers", [])
    ]
    split_patterns = [
        step.get("pattern") for step in config["pre_tokenizer"].get("pretokenizers", [])
    ]
    if normalizer_types != ["NFC", "Replace", "Lowercase"] or split_patterns != [
        {"Regex": WORD_PATTERN},
        None,
    ]:
        raise ValueError(
            "expected a lower-casing BPE tokenizer that marks the ends of words"
        )


def _build_byte_decoder() -> dict[str, int]:
    """Map vocabulary symbols to bytes.

    Printable bytes represent themselves. The rest, including space, are assigned consecutive code
    points starting at U+0100.
    """
    remapped_bytes = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    printable = {chr(byte): byte for byte in range(256) if byte not in remapped_bytes}
    return printable | {
        chr(0x100 + offset): byte for offset, byte in enumerate(remapped_bytes)
    }


_BYTE_DECODER = _build_byte_decoder()
