"""Subword ids from a ready-made tokenizer, which is asked only once about each distinct word."""

import os
from dataclasses import dataclass
from functools import cached_property
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from larder.errors import LarderError
from larder.llm.arrays import Rows, to_byte_rows, hash_spans, find_word_spans

DEFAULT_TOKENIZER = "word_bpe_49k.json"
ID_TYPE = np.dtype("<u4")
# Together about 100 MB in each Python worker.
REMEMBERED_WORDS = 2**22
REMEMBERED_IDS = 2**23

_CACHE_SLOT_DTYPE = np.dtype([("word", "i8"), ("start", "u4"), ("size", "u4")])
_WORDS_PER_CALL = 256
_PROBE_TEXT = "It's 42 Degrees,\tisn't it?\n Ünïcode  TOO. "


def load_tokenizer_definition(path: str | None = None) -> str:
    """The content of a ``tokenizers`` file, by default the word-level one in ``TOKENIZER_DIR``."""
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise LarderError("name a tokenizer file, or set TOKENIZER_DIR")
        path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    return Path(path).read_text(encoding="utf-8")


@dataclass
class SharedTokenizer:
    """A definition to broadcast. Its encoder serves all tasks of a job in one Python worker.

    The remembered words go with the broadcast, and take no memory from the jobs that follow.
    """

    definition: str

    @cached_property
    def size(self) -> int:
        return Tokenizer.from_str(self.definition).get_vocab_size()

    @cached_property
    def encoder(self) -> "SubwordEncoder":
        return SubwordEncoder(self.definition)


class SubwordEncoder:
    """Gives the ids of ``Tokenizer.encode(text, add_special_tokens=False)``.

    A tokenizer that marks word ends, and ignores case and white space, encodes each word on its
    own. Its answers are remembered by a 64-bit hash of the word, in a table of fixed size where a
    new word takes the slot of an old one. Any other tokenizer is given whole texts, which is about
    ten times slower.
    """

    def __init__(self, definition: str):
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added = self._tokenizer.get_added_tokens_decoder().values()
        self._added_tokens = [token.content.encode().lower() for token in added]

        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        tokens = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        self._ends_word = np.array(
            [token.endswith(suffix) for token in tokens] if suffix else []
        )
        self._slots = np.zeros(REMEMBERED_WORDS, _CACHE_SLOT_DTYPE)
        self._answers = np.empty(2 * REMEMBERED_IDS, ID_TYPE)
        self._answered = 0
        self._by_word = bool(suffix) and np.array_equal(
            self._encode_words(pa.array([_PROBE_TEXT])).values,
            self._ask([_PROBE_TEXT]).values,
        )

    def encode(self, texts: pa.Array) -> Rows:
        """The ids of each text. Texts must not be null."""
        return (
            self._encode_words(texts) if self._by_word else self._ask(texts.to_pylist())
        )

    def _encode_words(self, texts: pa.Array) -> Rows:
        if self._answered > REMEMBERED_IDS:
            self._slots[:], self._answered = 0, 0
        content, starts, ends = self._split(texts)
        hashes = hash_spans(content, starts.values, ends).view(np.int64)
        known = self._slots.take(hashes & (len(self._slots) - 1))

        missed = np.flatnonzero(known["word"] != hashes)
        new, firsts, which = np.unique(
            hashes[missed], return_index=True, return_inverse=True
        )
        spelling = content.tobytes()
        spans = zip(
            starts.values[missed[firsts]].tolist(), ends[missed[firsts]].tolist()
        )
        words = [spelling[start:end].decode() for start, end in spans]
        known[missed] = self._learn(new, words)[which]

        sizes = known["size"].astype(np.int64)
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        sources = np.repeat(known["start"] - offsets[:-1], sizes) + np.arange(
            offsets[-1]
        )
        return Rows(self._answers.take(sources), offsets[starts.bounds])

    def _split(self, texts: pa.Array) -> tuple[np.ndarray, Rows, np.ndarray]:
        """The bytes, and where their words start and end.

        There are far fewer distinct words in lower case and without the punctuation after them,
        but that must not make or break one of the tokenizer's added tokens.
        """
        content, bounds = to_byte_rows(pc.ascii_lower(texts))
        if any(map(content.tobytes().__contains__, self._added_tokens)):
            return to_byte_rows(texts).values, *find_word_spans(to_byte_rows(texts))
        after_letter = (content[:-1] >= ord("a")) & (content[:-1] <= ord("z"))
        is_stop = (content[1:] == ord(".")) | (content[1:] == ord(","))
        breaks = np.concatenate([bounds, np.flatnonzero(after_letter & is_stop) + 1])
        (starts, start_bounds), ends = find_word_spans(Rows(content, breaks))
        return content, Rows(starts, start_bounds[: len(bounds)]), ends

    def _learn(self, hashes: np.ndarray, words: list[str]) -> np.ndarray:
        """Ask about new words, remember the answers, and return where those are."""
        entries = np.empty(len(words), _CACHE_SLOT_DTYPE)
        entries["word"] = hashes
        is_plain = np.fromiter(map(str.isalpha, words), bool, len(words))
        for chosen, ask in ((is_plain, self._ask_jointly), (~is_plain, self._ask)):
            for asked in batched(np.flatnonzero(chosen).tolist(), _WORDS_PER_CALL):
                answers = ask([words[place] for place in asked])
                first = self._answered
                self._answered += len(answers.values)
                if self._answered > len(self._answers):
                    self._answers = np.resize(self._answers, 2 * self._answered)
                self._answers[first : self._answered] = answers.values
                entries["start"][list(asked)] = first + answers.bounds[:-1]
                entries["size"][list(asked)] = answers.sizes
        self._slots[hashes & (len(self._slots) - 1)] = entries
        return entries

    def _ask(self, texts: list[str]) -> Rows:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = pa.array(
            [encoding.ids for encoding in encodings], pa.large_list(pa.uint32())
        )
        return Rows(ids.values.to_numpy(), ids.offsets.to_numpy())

    def _ask_jointly(self, words: list[str]) -> Rows:
        """Encode words of letters as one text, and part the ids at the word ends if those tally."""
        ids = self._ask([" ".join(words)]).values
        ends = np.flatnonzero(self._ends_word[ids]) + 1
        return (
            Rows(ids, np.append(0, ends))
            if len(ends) == len(words)
            else self._ask(words)
        )
