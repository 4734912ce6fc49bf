"""Document-level text quality signals, computed in a single pass."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from casemart.llm import ragged, tasks
from casemart.llm.documents import valid_text
from casemart.llm.words import Words, characters_among, characters_where

SYMBOLS = "#*$%&|<>"
SENTENCE_ENDS = ".!?\"'”»。！？"
REPEAT_WINDOW = 3
# Function words such as articles are short in most languages, so no stop word list is needed.
FUNCTION_WORD_LETTERS = 3

SIGNALS = {
    "n_words": "maximal runs without ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among SYMBOLS",
    "n_letters": "letters of any script",
    "n_capitals": "upper-case letters",
    "n_lettered_words": "words with a letter",
    "n_function_words": "short words of letters only",
    "n_distinct_words": "different words",
    "n_echoes": "words that equal the word before them",
    "n_top_word": "occurrences of the most frequent word",
    "n_repeat_words": "words in a three-word window that occurs twice or more",
    "n_lines": "lines with a word",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_closed_lines": "lines that end as a sentence does",
}


def text_signals() -> Column:
    """Return a struct of :data:`SIGNALS` for the ``text`` column. All are 0 for a null text."""
    return tasks.map_texts(
        measure, valid_text(), ", ".join(f"{name} bigint" for name in SIGNALS)
    )


def measure(texts: pa.Array) -> pa.StructArray:
    words = Words.of(texts)
    signals = _word_signals(words) | _repetition_signals(words) | _line_signals(texts)
    return pa.StructArray.from_arrays(
        [signals[name] for name in SIGNALS], list(SIGNALS)
    )


def _word_signals(words: Words) -> dict[str, np.ndarray]:
    lengths = pc.utf8_length(words.vocabulary).to_numpy()
    n_letters = words.count_characters(characters_where(pc.utf8_is_alpha))
    return {
        "n_words": words.counts,
        "word_chars": words.totals(lengths),
        "n_symbols": words.totals(words.count_characters(characters_among(SYMBOLS))),
        "n_letters": words.totals(n_letters),
        "n_capitals": words.totals(
            words.count_characters(characters_where(pc.utf8_is_upper))
        ),
        "n_lettered_words": words.totals(n_letters > 0),
        "n_function_words": words.totals(
            (n_letters == lengths) & (lengths <= FUNCTION_WORD_LETTERS)
        ),
    }


def _repetition_signals(words: Words) -> dict[str, np.ndarray]:
    unigram_ids = ragged.factorize(words.rows * len(words.vocabulary) + words.ids)
    unigram_counts = np.bincount(unigram_ids)
    unigram_rows = np.empty_like(unigram_counts)
    top_word_counts = np.zeros_like(words.counts)
    unigram_rows[unigram_ids] = words.rows
    np.maximum.at(top_word_counts, unigram_rows, unigram_counts)

    # Extend n-grams one word at a time, pruning those that are unique within their text.
    # Factorizing at each step keeps the ids small without hashing, so there are no collisions.
    starts = np.flatnonzero(
        (words.remaining() >= REPEAT_WINDOW) & (unigram_counts[unigram_ids] > 1)
    )
    ngram_ids = unigram_ids[starts]
    for shift in range(1, REPEAT_WINDOW):
        ngram_ids = ragged.factorize(
            ngram_ids * len(unigram_counts) + unigram_ids[starts + shift]
        )
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    in_repeated_ngram = np.zeros(len(unigram_ids), bool)
    in_repeated_ngram[starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return {
        "n_distinct_words": np.bincount(unigram_rows, minlength=len(top_word_counts)),
        "n_echoes": ragged.row_sums(
            np.diff(unigram_ids, prepend=-1) == 0, words.offsets
        ),
        "n_top_word": top_word_counts,
        "n_repeat_words": ragged.row_sums(in_repeated_ngram, words.offsets),
    }


def _line_signals(texts: pa.Array) -> dict[str, np.ndarray]:
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    offsets = line_lists.offsets.to_numpy()
    last_char = pc.utf8_slice_codeunits(pc.ascii_rtrim_whitespace(lines), -1)
    has_word = pc.binary_length(last_char).to_numpy() > 0
    ends_sentence = pc.is_in(last_char, pa.array(list(SENTENCE_ENDS))).to_numpy(
        zero_copy_only=False
    )

    line_keys = (
        ragged.row_numbers(offsets) * len(lines)
        + lines.dictionary_encode().indices.to_numpy()
    )
    is_duplicate = has_word.copy()
    is_duplicate[np.unique(line_keys, return_index=True)[1]] = False
    return {
        "n_lines": ragged.row_sums(has_word, offsets),
        "n_dup_lines": ragged.row_sums(is_duplicate, offsets),
        "n_closed_lines": ragged.row_sums(ends_sentence, offsets),
    }
