"""Token ids of texts under a public tokenizer file, one encoder per Python worker.

``load`` picks the library by file type: ``tokenizers`` for ``.json``, ``sentencepiece`` for
``.model``.  A byte-level BPE file whose merges are listed in id order is run by tiktoken,
which gives the same ids several times faster; any other ``.json`` runs in ``tokenizers``.

Very long texts are encoded in overlapping chunks (:func:`encode_chunked`).  Two neighbouring
chunks are spliced where both start a token and the text has a space before an ASCII letter
or digit.  Such a place is always a boundary: the split pattern never joins a space to what
stands before it when a visible character follows, so no token crosses it and the tokens on
either side do not depend on the other side.  If the overlap has no such place, it is widened.
"""

from __future__ import annotations

import functools
import json

import numpy as np

CHUNK = 1 << 16
OVERLAP = 1 << 9

# Split pattern of byte-level BPE vocabularies: contractions, then words, numbers and other
# signs with one leading space, then runs of white space.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies: printable Latin-1
    characters stand for themselves, the other bytes for the characters from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteLevelEncoder:
    """Byte-level BPE through tiktoken, with the byte length of every token."""

    def __init__(self, spec: dict):
        import tiktoken

        letters = _byte_letters()
        special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        ranks = {bytes(letters[c] for c in token): i
                 for token, i in spec["model"]["vocab"].items() if token not in special}
        self._bpe = tiktoken.Encoding("file", pat_str=SPLIT, mergeable_ranks=ranks,
                                      special_tokens=special)
        self._lengths = np.zeros(max([*ranks.values(), *special.values()]) + 1, np.int64)
        for piece, i in [*ranks.items(), *((s.encode(), i) for s, i in special.items())]:
            self._lengths[i] = len(piece)

    def short(self, text: str) -> np.ndarray:
        return self._bpe.encode_to_numpy(text, allowed_special="all", disallowed_special=())

    def starts(self, ids: np.ndarray) -> np.ndarray:
        """Byte offset at which each token starts."""
        lengths = self._lengths[ids]
        return np.cumsum(lengths) - lengths

    def encode(self, text: str) -> np.ndarray:
        return self.short(text) if len(text) <= CHUNK else encode_chunked(self, text)


class LibraryEncoder:
    """Any other tokenizer file, whole texts at a time."""

    def __init__(self, encode):
        self._encode = encode

    def encode(self, text: str) -> np.ndarray:
        return np.asarray(self._encode(text), dtype=np.uint32)


def _stable(raw: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Those ``places`` of the bytes ``raw`` that hold a space followed by an ASCII letter or digit."""
    places = places[places + 1 < len(raw)]
    after = raw[places + 1]
    visible = ((after | 32) >= 97) & ((after | 32) <= 122) & (after < 128) \
        | (after >= 48) & (after <= 57)
    return places[(raw[places] == 32) & visible]


def encode_chunked(encoder, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> np.ndarray:
    """Ids of ``text``, encoded in chunks of ``chunk`` bytes that overlap by ``overlap``."""
    data = text.encode()
    raw = np.frombuffer(data, np.uint8)

    def piece(begin: int, end: int) -> tuple[np.ndarray, np.ndarray, int]:
        while end < len(data) and data[end] & 0xC0 == 0x80:  # not inside a character
            end += 1
        ids = encoder.short(data[begin:end].decode())
        return ids, begin + encoder.starts(ids), end

    out = []
    begin = 0
    ids, starts, end = piece(0, chunk)
    while end < len(data):
        width = overlap
        while True:
            at = max(begin, end - width)
            while data[at] & 0xC0 == 0x80:
                at -= 1
            if at <= begin:  # nothing to align on in the whole chunk: take it with the next
                ids, starts, end = piece(begin, end + max(chunk, end - begin))
                break
            next_ids, next_starts, next_end = piece(at, end + chunk)
            common = _stable(raw[:end], np.intersect1d(starts, next_starts, assume_unique=True))
            if len(common):
                splice = common[-1]
                out.append(ids[starts < splice])
                keep = next_starts >= splice
                ids, starts, begin, end = next_ids[keep], next_starts[keep], int(splice), next_end
                break
            width *= 2
    return np.concatenate([*out, ids])


@functools.lru_cache(maxsize=4)
def load(path: str):
    """The encoder of a tokenizer file; no begin, end or other tokens are ever added."""
    if path.endswith(".model"):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        return LibraryEncoder(lambda text: model.encode(text, num_threads=1))
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    model, split = spec["model"], spec.get("pre_tokenizer") or {}
    vocab = model.get("vocab")
    pairs = [m.split(" ") if isinstance(m, str) else m for m in model.get("merges", [])]
    if (model.get("type", "BPE") == "BPE" and split.get("type") == "ByteLevel"
            and not split.get("add_prefix_space") and split.get("use_regex", True)
            and not spec.get("normalizer") and not model.get("continuing_subword_prefix")
            and not any(t.get(k) for t in spec.get("added_tokens", ())
                        for k in ("lstrip", "rstrip", "single_word"))
            and all(vocab.get(a + b) == 256 + i for i, (a, b) in enumerate(pairs))):
        return ByteLevelEncoder(spec)
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(path)
    library.no_truncation()
    library.no_padding()
    return LibraryEncoder(lambda text: library.encode(text, add_special_tokens=False).ids)
