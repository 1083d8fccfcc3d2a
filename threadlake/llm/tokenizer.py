"""Published tokenizers, in a form that can be sent to executors, and the cutting into words."""

import hashlib
import json
import os
import string
import struct
from functools import cached_property
from importlib import metadata
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers

from threadlake.llm.batches import (
    map_in_chunks,
    unflatten_bytes,
    flatten_bytes,
    concat_by_offsets,
)

# What one Python worker remembers between batches: so many words of at most so many characters.
MAX_CACHED_WORDS = 600_000
MAX_CACHED_WORD_LENGTH = 32

LIBRARY_BATCH_SIZE = 1024

BLANK = 0x01
VISIBLE = 0x02
LETTER = 0x10
MARK = 0x20
# The first bytes of the characters beyond ASCII, less those that can begin Unicode white space.
NON_SPACE_LEAD_BYTES = bytes(set(range(0xC3, 0xF5)) - {0xE1, 0xE2, 0xE3})


class Tokenizer:
    """A `.json` file of the tokenizers library or a `.model` file of sentencepiece.

    The file is read once, where this object is made. No begin or end token is added, nothing is
    truncated or padded, and special strings in a text are treated as the library does by default.
    """

    def __init__(self, path: str | Path):
        self.library = {".json": "tokenizers", ".model": "sentencepiece"}.get(
            Path(path).suffix
        )
        if self.library is None:
            raise ValueError(f"{path} is neither a .json nor a .model tokenizer")
        self.content = Path(path).read_bytes()

    @classmethod
    def named(cls, name: str, folder: str | None = None) -> "Tokenizer":
        """The file `name` in `folder`, by default in the one that TOKENIZER_DIR names."""
        return cls(Path(folder or os.environ["TOKENIZER_DIR"], name))

    def __getstate__(self) -> dict:
        return {"library": self.library, "content": self.content}

    @property
    def version(self) -> str:
        """A digest that changes with the file and with the library that reads it."""
        release = f"{self.library} {metadata.version(self.library)}\n"
        return hashlib.sha256(release.encode() + self.content).hexdigest()

    @cached_property
    def encodes_by_word(self) -> bool:
        """Whether a text's ids are those of its `split_words`, as in plain byte-level BPE."""
        if self.library != "tokenizers":
            return False
        spec = json.loads(self.content)
        plain = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
        added = self._model.get_added_tokens_decoder().values()
        contents = pa.array([token.content for token in added], pa.string())
        return (
            spec["normalizer"] is None
            and plain.items() <= (spec["pre_tokenizer"] or {}).items()
            and not any(
                token.lstrip or token.rstrip or token.single_word for token in added
            )
            and all([token.content] == token.content.split() for token in added)
            and len(self.split_words(contents)[0]) == len(contents)
        )

    def split_words(self, texts: pa.Array) -> tuple[pa.StringArray, np.ndarray]:
        """The words of all texts in order, and the offsets at which each text's words begin.

        A word begins at a blank that is followed by a visible character, and at a punctuation
        mark that follows an ASCII letter or digit. Byte-level BPE never merges across such a
        place, in any version of Unicode. No byte is left out.
        """
        data, ends = flatten_bytes(texts)
        kind = np.frombuffer(data.tobytes().translate(self._byte_kinds), np.uint8)
        # BLANK and LETTER lie one bit below VISIBLE and MARK, so a shift pairs up neighbours.
        pair = kind[:-1] & (kind[1:] >> 1)
        cut = np.zeros(len(data) + 1, bool)
        cut[: len(pair)] = pair == BLANK
        cut[np.maximum(ends - 1, 0)] = False
        cut[1 : len(pair) + 1] |= pair == LETTER
        cut[ends] = True
        cuts = np.flatnonzero(cut)
        return unflatten_bytes(data, cuts).view(pa.string()), np.searchsorted(
            cuts, ends
        )

    def encode_each(self, texts: list[str]) -> list[bytes]:
        """The packed ids of each text, straight from the library."""
        packed = []
        for first in range(0, len(texts), LIBRARY_BATCH_SIZE):
            batch = texts[first : first + LIBRARY_BATCH_SIZE]
            if self.library == "sentencepiece":
                id_lists = self._model.encode(batch, num_threads=1)
            else:
                encodings = self._model.encode_batch_fast(
                    batch, add_special_tokens=False
                )
                id_lists = (encoding.ids for encoding in encodings)
            packed += [struct.pack(f"<{len(ids)}I", *ids) for ids in id_lists]
        return packed

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        """The packed ids of each text. Where it is safe, known words are not encoded again."""
        if self.encodes_by_word:
            return map_in_chunks(self._encode_by_word, texts)
        return map_in_chunks(
            lambda some: pa.array(self.encode_each(some.tolist()), pa.binary()), texts
        )

    def pieces(self) -> dict[int, bytes]:
        """The bytes that each id of a byte-level vocabulary stands for."""
        # Such a vocabulary writes the printable bytes as themselves and the rest from U+0100 on.
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        others = sorted(set(range(0x100)) - set(printable))
        byte_of = {chr(byte): byte for byte in printable}
        byte_of |= {chr(0x100 + place): byte for place, byte in enumerate(others)}

        def piece(token: str) -> bytes:
            values = [byte_of.get(character) for character in token]
            return token.encode() if None in values else bytes(values)

        return {
            number: piece(token) for token, number in self._model.get_vocab().items()
        }

    def _encode_by_word(self, texts: pa.Array) -> pa.BinaryArray:
        words, offsets = self.split_words(texts)
        coded = words.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False)
        ids = np.fromiter(map(self._memo.get, distinct), object, len(distinct))
        new = np.flatnonzero(np.equal(ids, None))
        ids[new] = np.fromiter(
            self.encode_each(distinct[new].tolist()), object, len(new)
        )
        kept = new[: MAX_CACHED_WORDS - len(self._memo)]
        entries = zip(distinct[kept], ids[kept])
        self._memo.update(
            entry for entry in entries if len(entry[0]) <= MAX_CACHED_WORD_LENGTH
        )
        return concat_by_offsets(
            pa.array(ids, pa.binary()).take(coded.indices), offsets
        )

    @cached_property
    def _memo(self) -> dict[str, bytes]:
        return {}

    @cached_property
    def _model(self) -> tokenizers.Tokenizer | sentencepiece.SentencePieceProcessor:
        if self.library == "sentencepiece":
            return sentencepiece.SentencePieceProcessor(model_proto=self.content)
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        model = tokenizers.Tokenizer.from_buffer(self.content)
        model.no_truncation()
        model.no_padding()
        return model

    @cached_property
    def _byte_kinds(self) -> bytes:
        kinds = np.zeros(0x100, np.uint8)
        kinds[[*range(0x21, 0x7F), *NON_SPACE_LEAD_BYTES]] = VISIBLE
        # The white space before a special string is encoded as if the text ended there.
        for token in self._model.get_added_tokens_decoder().values():
            kinds[token.content.encode()[0]] = 0
        kinds[list(b" \t\r\n")] |= BLANK
        kinds[list((string.ascii_letters + string.digits).encode())] |= LETTER
        kinds[list(b".,;:!?")] |= MARK
        return kinds.tobytes()
