"""Byte-pair encoding of whole batches of texts with numpy.

A batch is one buffer of UTF-8 bytes. Its pre-tokens are found from the class of each
character, equal pre-tokens are merged once, and merging runs over all of them at a time.
The results equal those of the ``tokenizers`` library for byte-level BPE files.
"""

from __future__ import annotations

import json
import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

LETTER, NUMBER, SPACE, OTHER = range(4)
NO_MERGE = np.int32(2**31 - 1)
SLICE_BYTES = 2_000_000
TABLES = [(20, np.uint64(0x9E3779B97F4A7C15)), (18, np.uint64(0xC2B2AE3D27D4EB4F)), (16, np.uint64(0x165667B19E3779F9))]

# Characters with Unicode's White_Space property.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F,
               0x205F, 0x3000]


def _character_classes() -> np.ndarray:
    kinds = {"L": LETTER, "N": NUMBER}
    classes = np.array([kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)], np.uint8)
    classes[WHITE_SPACE] = SPACE
    return classes


def _byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabulary files."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions of the items of many slices, one slice after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


class KeyTable:
    """Finds 64-bit keys in a fixed set by hash tables, each for the keys whose slot was taken before."""

    def __init__(self, keys: np.ndarray):
        self.keys = np.append(keys.astype(np.uint64), np.uint64(2**64 - 1))
        self.tables = []
        rest = np.arange(len(keys))
        for bits, factor in TABLES:
            table = np.full(1 << bits, len(keys), np.int32)
            slots = self.keys[rest] * factor >> np.uint64(64 - bits)
            table[slots] = rest
            rest = rest[table[slots] != rest]
            self.tables.append((table, factor, np.uint64(64 - bits)))
        if len(rest):
            raise ValueError("too many keys for the tables")

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Position of each key in the set; the number of keys where it is missing."""
        keys = keys.astype(np.uint64, copy=False)
        found = np.full(len(keys), len(self.keys) - 1)
        open_ = slice(None)
        for table, factor, shift in self.tables:
            at = table[keys[open_] * factor >> shift]
            found[open_] = np.where(self.keys[at] == keys[open_], at, len(self.keys) - 1)
            open_ = np.flatnonzero(found == len(self.keys) - 1)
        return found


def group_equal(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One position for each distinct code, and the group of every code, without sorting."""
    bits = max(8, int(len(codes)).bit_length())
    table = np.zeros(1 << bits, np.int64)
    leader = np.empty(len(codes), np.int64)
    pending, factor = np.arange(len(codes)), int(TABLES[0][1])
    while len(pending):
        slots = codes[pending] * np.uint64(factor) >> np.uint64(64 - bits)
        table[slots] = pending
        at = table[slots]
        same = codes[at] == codes[pending]
        leader[pending[same]] = at[same]
        pending, factor = pending[~same], factor * int(TABLES[1][1]) % 2**64
    leads = np.flatnonzero(leader == np.arange(len(codes)))
    number = np.empty(len(codes), np.int64)
    number[leads] = np.arange(len(leads))
    return leads, number[leader]


def unlike_leader(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, leader: np.ndarray) -> np.ndarray:
    """Pieces whose length or bytes differ from those of the piece that leads their group."""
    unlike = lengths != lengths[leader]
    widths = np.where(unlike | (leader == np.arange(len(leader))), 0, lengths)
    wrong = np.flatnonzero(data[ragged(starts, widths)] != data[ragged(starts[leader], widths)])
    unlike[np.searchsorted(np.cumsum(widths), wrong, "right")] = True
    return np.flatnonzero(unlike)


@dataclass
class Pieces:
    """Distinct byte strings of a buffer and where each occurs."""

    starts: np.ndarray
    lengths: np.ndarray
    which: np.ndarray
    segment_pieces: np.ndarray


class BytePairs:
    """Vocabulary and merges of a byte-level BPE file, as arrays that are cheap to broadcast.

    With ``special_tokens`` false, the strings of special tokens inside a text are plain text.
    """

    def __init__(self, path: str, special_tokens: bool = True):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        split = spec.get("pre_tokenizer") or {}
        if spec["model"]["type"] != "BPE" or split.get("type") != "ByteLevel" or split.get("add_prefix_space") \
                or spec.get("normalizer") or not split.get("use_regex", True):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        letters, vocabulary = _byte_letters(), spec["model"]["vocab"]
        added = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.special = {text.encode(): i for text, i in sorted(added.items(), key=lambda x: -len(x[0]))}
        texts = {i: bytes(letters[c] for c in text) for text, i in vocabulary.items()}
        texts |= {i: text for text, i in self.special.items()}
        if not special_tokens:
            self.special = {}
        self.size = max(texts) + 1
        ordered = [texts.get(i, b"") for i in range(self.size)]
        self.token_bytes = np.frombuffer(b"".join(ordered), np.uint8)
        self.token_lengths = np.array([len(t) for t in ordered], np.int64)
        self.token_starts = np.cumsum(self.token_lengths) - self.token_lengths

        self.byte_symbols = np.full(256, -1, np.int32)
        for letter, byte in letters.items():
            self.byte_symbols[byte] = vocabulary[letter]
        pairs, products = [], []
        for merge in spec["model"]["merges"]:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pairs.append(vocabulary[left] * self.size + vocabulary[right])
            products.append(vocabulary[left + right])
        self.products = np.array(products, np.int32)
        self.pairs = KeyTable(np.array(pairs))
        singles = self.byte_symbols.astype(np.int64)
        self.byte_ranks = self.ranks((singles[:, None] * self.size + singles[None, :]).ravel())

        self.classes = _character_classes()
        inside = np.zeros(65536, bool)
        codes = self.token_bytes.astype(np.int64)
        joined = np.ones(len(codes) - 1, bool)
        joined[(self.token_starts[self.token_starts > 0] - 1).clip(max=len(joined) - 1)] = False
        inside[(codes[:-1] * 256 + codes[1:])[joined]] = True
        #: Byte pairs that no token holds side by side: no merge ever crosses them.
        self.forced_cuts = ~inside
        random = np.random.default_rng(20).integers(1, 2**63, 257, np.uint64)
        self.byte_codes, factor = random[:256], random[256] | np.uint64(1)
        self.factor, self.inverse = factor, np.uint64(pow(int(factor), -1, 2**64))

    def ranks(self, keys: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of symbols; NO_MERGE where they never merge."""
        found = self.pairs.find(keys)
        return np.where(found == len(self.products), NO_MERGE, found).astype(np.int32)

    def _classify(self, data: np.ndarray) -> np.ndarray:
        """Class of the character that each byte belongs to."""
        kinds = self.classes[data]
        for low, high, width in ((0xC2, 0xE0, 2), (0xE0, 0xF0, 3), (0xF0, 0xF5, 4)):
            lead = np.flatnonzero((data >= low) & (data < high))
            if len(lead):
                code = data[lead].astype(np.int64) & (0xFF >> (width + 1))
                for k in range(1, width):
                    code = code << 6 | data[lead + k] & 0x3F
                for k in range(width):
                    kinds[lead + k] = self.classes[code]
        return kinds

    def pre_token_starts(self, data: np.ndarray, segments: np.ndarray) -> np.ndarray:
        """Marks the first byte of each pre-token. ``segments``: start of each text, none of them empty.

        A pre-token is a run of letters, of digits or of other characters with one space
        before it, a run of white space, or an English contraction such as 's.
        """
        kinds = self._classify(data)
        begins = np.empty(len(data), bool)
        begins[0] = True
        np.not_equal(kinds[1:], kinds[:-1], out=begins[1:])
        begins[segments] = True
        starts = np.flatnonzero(begins)
        ends = np.append(starts[1:], len(data))
        closing = np.zeros(len(data) + 1, bool)
        closing[segments] = True
        closing[len(data)] = True

        # The last character of white space before a word stands apart; a plain space joins the word.
        inner = (kinds[starts] == SPACE) & ~closing[ends]
        end = ends[inner]
        last = end - 1
        wide = data[last] >= 0x80
        last[wide] -= np.where(data[last[wide] - 1] >= 0xC0, 1, 2)
        begins[last] = True
        begins[end[data[last] == 0x20]] = False

        quote = (ends - starts == 1) & (data[starts] == 0x27) & ~closing[ends] & begins[starts]
        at = starts[quote]
        if len(at):
            padded = np.append(data, [0, 0]).astype(np.uint8)
            one, two = padded[at + 1], padded[at + 2]
            two = np.where(begins[np.minimum(at + 2, len(data) - 1)], 0, two)
            short = np.isin(one, np.frombuffer(b"stmd", np.uint8))
            long = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
            for found, width in ((at[short], 2), (at[long], 3)):
                begins[found + 1] = False
                after = found + width
                begins[after[after < len(data)]] = True
        return begins

    def distinct(self, data: np.ndarray, begins: np.ndarray, segments: np.ndarray) -> Pieces:
        """Group equal pieces, so that each is encoded once.

        Pieces are grouped by a 64-bit code of their bytes. Every member is then compared with
        the first of its group, byte by byte, and those that differ are grouped anew.
        """
        starts = np.flatnonzero(begins)
        ends = np.append(starts[1:], len(data))
        powers = self._powers(self.factor, len(data))
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.byte_codes[data] * powers, out=sums[1:])
        codes = (sums[ends] - sums[starts]) * self._powers(self.inverse, len(data))[starts]
        lengths = ends - starts
        first, which = group_equal(codes)
        differ = unlike_leader(data, starts, lengths, first[which])
        if len(differ):
            texts = [data[starts[i]:ends[i]].tobytes() for i in differ.tolist()]
            fresh = {text: i for text, i in zip(reversed(texts), reversed(differ.tolist()), strict=True)}
            number = {text: len(first) + k for k, text in enumerate(fresh)}
            first = np.append(first, list(fresh.values()))
            which[differ] = [number[text] for text in texts]
        counts = np.diff(np.append(np.searchsorted(starts, segments), len(starts)))
        return Pieces(starts[first], lengths[first], which, counts)

    def _powers(self, base: np.uint64, count: int) -> np.ndarray:
        cache = self.__dict__.setdefault("_cache", {})
        if len(cache.get(int(base), ())) < count:
            cache[int(base)] = np.cumprod(np.append(np.uint64(1), np.full(max(count, SLICE_BYTES), base, np.uint64)))
        return cache[int(base)][:count]

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "_cache"}

    def merge(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Symbols left of each byte string, and how many, after all merges.

        Every round applies, in all strings at once, each string's pair of lowest rank.
        """
        left = np.zeros(len(starts), np.int64)
        kept: list[tuple[np.ndarray, np.ndarray]] = []
        at = ragged(starts, lengths)
        bytes_ = data[at]
        symbols = self.byte_symbols[bytes_]
        owner, counts = np.arange(len(starts)), lengths.astype(np.int64)
        last = np.zeros(len(at), bool)
        last[np.cumsum(counts) - 1] = True
        ranks = np.full(len(at), NO_MERGE)
        ranks[:-1] = self.byte_ranks[bytes_[:-1].astype(np.int64) << 8 | bytes_[1:]]
        ranks[last] = NO_MERGE
        while len(owner):
            lowest = np.minimum.reduceat(ranks, np.cumsum(counts) - counts)
            done = lowest == NO_MERGE
            if done.any():
                over = np.repeat(done, counts)
                left[owner[done]] = counts[done]
                kept.append((owner[done], symbols[over]))
                symbols, ranks, last = symbols[~over], ranks[~over], last[~over]
                owner, counts, lowest = owner[~done], counts[~done], lowest[~done]
                if not len(owner):
                    break
            hits = np.flatnonzero(ranks == np.repeat(lowest, counts))
            # In a run such as aaaa the pair aa overlaps itself: every second place merges.
            order = np.arange(len(hits))
            run = np.maximum.accumulate(np.where(np.diff(hits, prepend=-2) != 1, order, 0))
            hits = hits[(order - run) % 2 == 0]
            symbols[hits] = self.products[ranks[hits]]
            last[hits] = last[hits + 1]
            alive = np.ones(len(symbols), bool)
            alive[hits + 1] = False
            counts = np.add.reduceat(alive, np.cumsum(counts) - counts, dtype=np.int64)
            symbols, ranks, last = symbols[alive], ranks[alive], last[alive]
            hits -= np.arange(len(hits))
            touched = np.concatenate([hits, hits[hits > 0] - 1])
            ranks[touched] = NO_MERGE
            touched = touched[~last[touched]]
            ranks[touched] = self.ranks(symbols[touched].astype(np.int64) * self.size + symbols[touched + 1])
        out = np.empty(left.sum(), np.int32)
        offsets = np.cumsum(left) - left
        for owners, found in kept:
            out[ragged(offsets[owners], left[owners])] = found
        return out, left


def text_slices(texts: pa.Array, size: int = SLICE_BYTES):
    """Yields (first row, bytes, lengths) for runs of rows of about ``size`` bytes; null texts count as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(bounds, bounds[row] + size, "right")) - 1)
        yield row, whole[bounds[row]: bounds[stop]], np.diff(bounds[row: stop + 1])
        row = stop


def split_special(pairs: BytePairs, data: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts around special tokens. Returns segment starts, their text's number, and special ids (else -1)."""
    starts = np.cumsum(lengths) - lengths
    full = lengths > 0
    segments, rows = starts[full], np.flatnonzero(full)
    raw = data.tobytes()
    found: dict[int, tuple[int, int]] = {}
    for text, token in pairs.special.items():
        at = raw.find(text)
        while at >= 0:
            row = int(np.searchsorted(segments, at, "right")) - 1
            if at + len(text) <= segments[row] + lengths[rows[row]]:
                found[at] = (len(text), token)
                at = raw.find(text, at + len(text))
            else:
                at = raw.find(text, at + 1)
    tokens = np.full(len(segments), -1, np.int64)
    if not found:
        return segments, rows, tokens
    cuts = dict(zip(segments.tolist(), tokens.tolist(), strict=True))
    for at, (width, token) in sorted(found.items()):
        cuts[at] = token
        if at + width < len(data):
            cuts.setdefault(at + width, -1)
    segments = np.array(sorted(cuts), np.int64)
    return segments, rows[np.searchsorted(starts[full], segments, "right") - 1], np.array([cuts[s] for s in segments])
