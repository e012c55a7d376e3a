"""Exact byte-pair encoding by dynamic programming over prefixes, and its decoding.

For every prefix of a word exactly one token can come last in the prefix's encoding.
The candidates are the vocabulary entries that end there, found by one pass of an
Aho-Corasick automaton; the right one is the candidate that starts the word or may follow
the last token of the prefix before it.  Two tokens may stand side by side when no
merge would ever join them across their boundary.  Following the stored last tokens
backwards gives the encoding without replaying any merges.

The distinct words of many texts advance together, one letter at a time, so that each step
is a few array operations for all of them.
"""

from __future__ import annotations

import json
import unicodedata
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Marks the end of a word inside the automaton; no vocabulary entry holds it.
END = "\n"
#: Answers on neighbouring tokens that a task keeps.
KNOWN_PAIRS = 2**20
#: Letters that have a column in the step table; words with others, and words of more than
#: LONG_WORD letters, are encoded one after another.
COLUMNS, LONG_WORD = 127, 100
#: Letters encoded at a time.
GROUP_LETTERS = 1_000_000


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255]
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class WordBpe:
    """Encoder and decoder for a word-level BPE vocabulary in the JSON text ``definition``."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        self.suffix = model.get("end_of_word_suffix") or ""
        self.vocab: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.text_of = {i: t for t, i in self.vocab.items()} | {i: t for t, i in self.special.items()}
        pieces = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(pieces["pattern"]["Regex"])
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.letters = byte_letters()
        self.merges: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            pair = self.vocab[left], self.vocab[right]
            self.merges[pair] = rank
            self.parts[self.vocab[left + right]] = (*pair, rank)
        # The Aho-Corasick automaton: each state is the longest ending of the text so far that
        # starts a token; ``endings`` lists the tokens that end there, longest first.
        self.steps: list[dict[str, int]] = [{}]
        self.endings: list[tuple] = [()]
        self.shorter = [0]
        own: dict[int, tuple[int, int]] = {}
        for token, i in self.vocab.items():
            key = token.removesuffix(self.suffix) + END if self.suffix and token.endswith(self.suffix) else token
            state = 0
            for letter in key:
                state = self.steps[state].setdefault(letter, len(self.steps))
                if state == len(self.steps):
                    self.steps.append({})
            own[state] = (i, len(key))
        self.shorter = [0] * len(self.steps)
        self.endings = [()] * len(self.steps)
        queue = [0]
        for state in queue:
            for letter, after in self.steps[state].items():
                queue.append(after)
                if state:
                    self.shorter[after] = self._step(self.shorter[state], letter)
                self.endings[after] = ((own[after],) if after in own else ()) + self.endings[self.shorter[after]]
        self.may_follow: dict[tuple[int, int], bool] = {}
        self._build_arrays(own, queue)

    def _step(self, state: int, letter: str) -> int:
        """The state after one more letter."""
        while (after := self.steps[state].get(letter)) is None:
            if not state:
                return 0
            state = self.shorter[state]
        return after

    def _build_arrays(self, own: dict[int, tuple[int, int]], states: list[int]) -> None:
        """The automaton and the merges as arrays; ``states`` lists shorter endings first."""
        used = Counter(letter for steps in self.steps for letter in steps if letter != END)
        column = {letter: i for i, (letter, _) in enumerate(used.most_common(COLUMNS))} | {END: COLUMNS}
        self.column = np.array([column.get(letter, COLUMNS + 1) for letter in self.letters], np.uint8)
        self.column[ord(END)] = COLUMNS
        # The next state for each state and column, and the first state whose token ends there.
        table = np.zeros((len(self.steps), COLUMNS + 1), np.int32)
        self.token, self.length, self.first, self.next = np.zeros((4, len(self.steps)), np.int32)
        for state in states:
            if state:
                table[state] = table[self.shorter[state]]
                self.next[state] = self.first[self.shorter[state]]
            for letter, after in self.steps[state].items():
                if letter in column:
                    table[state, column[letter]] = after
            self.first[state] = state if state in own else self.next[state]
            self.token[state], self.length[state] = own.get(state, (0, 0))
        self.table = table.ravel()
        size = max(self.text_of) + 1
        self.left, self.right, self.made = np.full((3, size), -1, np.int64)
        for token, (left, right, rank) in self.parts.items():
            self.left[token], self.right[token], self.made[token] = left, right, rank
        merges = np.array(sorted((a * size + b, rank) for (a, b), rank in self.merges.items()), np.int64).reshape(-1, 2)
        # The last entry stands for every pair that never merges.
        self.merge_keys = np.append(merges[:, 0], np.iinfo(np.int64).max)
        self.merge_ranks = np.append(merges[:, 1], np.iinfo(np.int64).max)
        self.pair_keys, self.pair_fits = np.full(KNOWN_PAIRS, -1, np.int64), np.zeros(KNOWN_PAIRS, bool)
        self.token_texts = pa.array([self.text_of.get(i, "") for i in range(size)], pa.string())

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The tokens that stand at one edge of ``token`` while it is built, each with the merge that ends it."""
        out, until = [(token, float("inf"))], self.parts.get(token)
        while until:
            out.append((until[side], until[2]))
            until = self.parts.get(until[side])
        return out

    def compatible(self, left: int, right: int) -> bool:
        """Whether ``right`` may follow ``left`` in an encoding."""
        known = self.may_follow.get((left, right))
        if known is None:
            if len(self.may_follow) > KNOWN_PAIRS:
                self.may_follow.clear()
            rights = self._edge(right, 0)
            # Equal merges run from left to right, so the left edge changes first.
            known = self.may_follow[left, right] = not any(
                rank < left_end and rank <= right_end
                for x, left_end in self._edge(left, 1)
                for y, right_end in rights
                if (rank := self.merges.get((x, y))) is not None
            )
        return known

    def all_compatible(self, lefts: np.ndarray, rights: np.ndarray) -> np.ndarray:
        """``compatible`` for many pairs."""
        keys = lefts.astype(np.int64) * len(self.made) + rights
        slots = (keys ^ (keys >> 13)) % KNOWN_PAIRS
        fits = self.pair_fits[slots]
        new = np.flatnonzero(self.pair_keys[slots] != keys)
        if len(new):
            asked, place = np.unique(keys[new], return_inverse=True)
            answers = self._never_merge(*np.divmod(asked, len(self.made)))
            fits[new] = answers[place]
            # Of pairs that share a slot, the one written last stays; key and answer agree.
            slots = (asked ^ (asked >> 13)) % KNOWN_PAIRS
            _, last = np.unique(slots[::-1], return_index=True)
            last = len(slots) - 1 - last
            self.pair_keys[slots[last]], self.pair_fits[slots[last]] = asked[last], answers[last]
        return fits

    def _never_merge(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Whether no merge joins the tokens across their boundary.

        Takes the two tokens apart again, the later merge first, and looks at the parts that
        touch at each moment.
        """
        fits = np.ones(len(x), bool)
        at = np.arange(len(x))
        x_end = np.full(len(x), np.iinfo(np.int64).max)
        y_end = x_end.copy()
        while len(at):
            keys = x * len(self.made) + y
            found = np.searchsorted(self.merge_keys, keys)
            rank = np.where(self.merge_keys[found] == keys, self.merge_ranks[found], np.iinfo(np.int64).max)
            joined = (rank < x_end) & (rank <= y_end)
            fits[at[joined]] = False
            x_made, y_made = self.made[x], self.made[y]
            # Equal merges run from left to right, so the right one is undone first.
            x_last = x_made > y_made
            x_end, y_end = np.where(x_last, x_made, x_end), np.where(x_last, y_end, y_made)
            x, y = np.where(x_last, self.right[x], x), np.where(x_last, y, self.left[y])
            going = ~joined & (np.maximum(x_made, y_made) >= 0)
            at, x, y, x_end, y_end = at[going], x[going], y[going], x_end[going], y_end[going]
        return fits

    def encode_distinct(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all ``words``, one after another, and how many each word has."""
        listed = words.to_pylist()
        data = np.frombuffer("".join([word + END for word in listed]).encode(), np.uint8)
        codes = self.column[data]
        ends = np.flatnonzero(data == ord(END))
        starts = np.append(0, ends[:-1] + 1)
        sizes = ends - starts + bool(self.suffix)
        alone = (sizes > LONG_WORD) | np.logical_or.reduceat(codes > COLUMNS, starts)
        alone |= pc.is_in(words, value_set=pa.array(list(self.special), pa.string())).to_numpy(zero_copy_only=False)
        order = np.flatnonzero(~alone)
        order = order[np.argsort(-sizes[order], kind="stable")]
        begin, size = starts[order], sizes[order]
        # For the prefix that ends at each letter: its last token and that token's length.
        last, back = np.full(len(data), -1, np.int32), np.zeros(len(data), np.int32)
        state = np.zeros(len(order), np.int32)
        for step in range(size[0] if len(size) else 0):
            going = np.searchsorted(-size, -step)
            at = begin[:going] + step
            state = self.table[state[:going] * (COLUMNS + 1) + codes[at]]
            ending = self.first[state]
            while len(at):
                token, length = self.token[ending], self.length[ending]
                fits = length == step + 1
                before = last[at - length]
                ask = np.flatnonzero(~fits & (before >= 0) & (ending > 0))
                fits[ask] = self.all_compatible(before[ask], token[ask])
                last[at[fits]], back[at[fits]] = token[fits], length[fits]
                left = ~fits & (ending > 0)
                at, ending = at[left], self.next[ending[left]]
        used = np.zeros(len(data), bool)
        at = begin + size - 1
        while len(at):
            used[at] = True
            at = at - back[at]
            left = at >= begin
            at, begin = at[left], begin[left]
        counts = np.add.reduceat(used, starts, dtype=np.int64)
        if not alone.any():
            return last[used], counts
        others = [listed[i] for i in np.flatnonzero(alone)]
        known = self.encode_words(word for word in others if word not in self.special)
        known |= {mark: [i] for mark, i in self.special.items()}
        counts[alone] = [len(known[word]) for word in others]
        ids = np.empty(counts.sum(), np.int32)
        from_others = np.repeat(alone, counts)
        ids[~from_others] = last[used]
        ids[from_others] = [i for word in others for i in known[word]]
        return ids, counts

    def encode_words(self, words: Iterable[str]) -> dict[str, list[int]]:
        """Token ids of each normalised word.

        Words are taken in sorted order, so that the prefixes a word shares with the
        one before it keep their last tokens.
        """
        out, known = {}, ""
        states, last, back = [0], [-1], [0]
        may_follow, steps, endings = self.may_follow, self.steps, self.endings
        for word in sorted(set(words)):
            plain = word.isascii() and word.isalnum()
            text = word if plain else "".join([self.letters[b] for b in word.encode("utf-8", "replace")])
            text += END if self.suffix else ""
            end = 0
            for a, b in zip(text, known):
                if a != b:
                    break
                end += 1
            del states[end + 1:], last[end + 1:], back[end + 1:]
            known, state = text, states[end]
            for letter in text[end:]:
                end += 1
                after = steps[state].get(letter)
                state = self._step(state, letter) if after is None else after
                token, start = -1, 0
                for token, length in endings[state]:
                    start = end - length
                    if not start:
                        break
                    before = last[start]
                    if before >= 0:
                        fits = may_follow.get((before, token))
                        if self.compatible(before, token) if fits is None else fits:
                            break
                else:
                    token = -1
                states.append(state)
                last.append(token)
                back.append(start)
            ids = []
            while end:
                ids.append(last[end])
                end = back[end]
            out[word] = ids[::-1]
        return out

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The vocabulary texts of each list of ids, special tokens included, joined by spaces."""
        return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, self.token_texts.take(ids.values)), " ")

    def _split(self, text: str) -> list[str]:
        """The normalised words of a text without special tokens."""
        if text.isascii():
            text = text.lower()
        else:
            # Lower case letter by letter: a sigma does not depend on its neighbours.
            text = unicodedata.normalize("NFC", text).replace("\u03a3", "\u03c3").lower()
        return self.words.findall(text)

    def _words(self, text: str) -> list[str]:
        """The words and special tokens of a text; no other word looks like a special token."""
        if not any(mark in text for mark in self.special):
            return self._split(text)
        parts = self.specials.split(text)
        return [word for part in parts for word in ([part] if part in self.special else self._split(part))]

    def encode(self, texts: Sequence[str]) -> pa.ListArray:
        """The token ids of each text."""
        words, ends = [], [0]
        for text in texts:
            words += self._words(text)
            ends.append(len(words))
        if not words:
            return pa.array([[]] * len(texts), pa.list_(pa.int32()))
        distinct = pa.array(words, pa.string()).dictionary_encode()
        ids, counts = self.encode_distinct(distinct.dictionary)
        by_word = pa.ListArray.from_arrays(np.append(0, np.cumsum(counts)).astype(np.int32), pa.array(ids)).take(distinct.indices)
        return pa.ListArray.from_arrays(by_word.offsets.take(pa.array(ends)), by_word.values)

    def encode_groups(self, texts: Iterable[str]) -> Iterator[pa.ListArray]:
        """``encode`` in groups of about GROUP_LETTERS letters, to bound the memory for their words."""
        group, size = [], 0
        for text in texts:
            group.append(text)
            size += len(text)
            if size >= GROUP_LETTERS:
                yield self.encode(group)
                group, size = [], 0
        if group:
            yield self.encode(group)


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> WordBpe:
    """One encoder per Python worker, kept between batches and tasks."""
    return WordBpe(definition)


def _per_text(docs: DataFrame, tokenizer_path: str, result: Callable[[WordBpe, pa.ListArray], pa.Array], schema: str) -> Column:
    """``result(tokenizer, ids)`` for the column ``text``, one group of texts at a time."""
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.arrow_udf(schema)
    def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = _tokenizer(shared.value)
        for texts in batches:
            # Each group leaves before the next is encoded, so a batch's results never pile up.
            for ids in tokenizer.encode_groups(text.as_py() or "" for text in texts):
                yield result(tokenizer, ids)

    return tokenize("text")


def count_tokens(docs: DataFrame, tokenizer_path: str) -> Column:
    """How many tokens the column ``text`` of ``docs`` has; null has none."""
    return _per_text(docs, tokenizer_path, lambda _, ids: ids.value_lengths(), "int")


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``docs`` with token_ids (array of int) and decoded (the text that the ids decode to).

    ``tokenizer_path`` names a word-level BPE vocabulary in JSON, read where this is
    called.  The strings of special tokens in a text become those tokens; none are
    added.  A null or empty text gives no ids and an empty decoded text.  Columns of
    ``docs`` named like the added ones are replaced.
    """

    def both(tokenizer: WordBpe, ids: pa.ListArray) -> pa.Array:
        return pa.StructArray.from_arrays([ids, tokenizer.decode(ids)], ["ids", "decoded"])

    tokens = _per_text(docs, tokenizer_path, both, "ids array<int>, decoded string")
    columns = [c for c in docs.columns if c not in ("token_ids", "decoded")]
    return docs.select(*columns, tokens.alias("_tokens")).select(
        *columns, F.col("_tokens.ids").alias("token_ids"), F.col("_tokens.decoded").alias("decoded")
    )
