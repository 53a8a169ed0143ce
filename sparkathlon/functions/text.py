"""Column expressions for splitting, counting, cleaning and extracting text. Lengths are measured in code points."""

from __future__ import annotations

import string
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkathlon.functions.columns import ColumnOrName, as_column, constant, let

SPACE = r"\p{IsWhite_Space}"
NON_SPACE = r"\P{IsWhite_Space}"
ASCII_PUNCTUATION = string.punctuation
DIGIT_WORDS = (
    "zero",
    "one",
    "two",
    "three",
    "four",
    "five",
    "six",
    "seven",
    "eight",
    "nine",
)


def escape_regex(text: str) -> str:
    """Escape the text for literal matching in a regex. The result is also valid inside a character class."""
    return "".join(char if char.isalnum() else rf"\x{{{ord(char):x}}}" for char in text)


def any_of_pattern(literals: Iterable[str]) -> str:
    """Build a regex alternation of the literals that prefers the longest match at each position."""
    return "|".join(
        escape_regex(text) for text in sorted(literals, key=len, reverse=True)
    )


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def all_matches(text: ColumnOrName, pattern: str, group: int = 0) -> Column:
    """Return all non-overlapping regex matches, from left to right."""
    return F.regexp_extract_all(text, F.lit(pattern), group)


def first_match(text: ColumnOrName, pattern: str, group: int = 0) -> Column:
    """Return the first regex match, or null if there is none or it is empty."""
    return F.nullif(F.regexp_extract(text, pattern, group), F.lit(""))


def trim_whitespace(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return F.regexp_replace(text, rf"\A{SPACE}++|(?<!{SPACE}){SPACE}++\z", "")


def words(text: ColumnOrName) -> Column:
    """Split the text into words on Unicode whitespace."""
    return all_matches(text, f"{NON_SPACE}++")


def word_count(text: ColumnOrName) -> Column:
    """Count the whitespace-delimited words, as defined by :func:`words`."""
    return F.array_size(words(text))


def first_word(text: ColumnOrName) -> Column:
    """Return the first word, as defined by :func:`words`, or null if there is none."""
    return first_match(text, f"{NON_SPACE}++")


def sentences(text: ColumnOrName) -> Column:
    """Split the trimmed text into sentences on whitespace after '.', '!' or '?'. Blank text yields an empty array."""
    return F.array_remove(F.split(trim_whitespace(text), rf"(?<=[.!?]){SPACE}++"), "")


def characters(text: ColumnOrName) -> Column:
    """Split the text into an array with one string per code point."""
    return F.array_remove(F.split(text, ""), "")


def code_points(text: ColumnOrName) -> Column:
    """Return the text's code points as integers."""
    return F.transform(characters(text), lambda char: F.ascii(char))


def word_tokens(text: ColumnOrName, stop_words: Sequence[str] = ()) -> Column:
    """Tokenize into lowercase runs of two or more letters, digits or underscores, excluding stop words.

    Null text yields an empty array.
    """
    tokens = all_matches(F.lower(null_to_empty(text)), r"[\p{L}\p{N}_]{2,}+")
    return (
        F.filter(tokens, lambda token: ~token.isin(*stop_words))
        if stop_words
        else tokens
    )


def append_bigrams(tokens: Column) -> Column:
    """Return the tokens followed by their space-joined bigrams."""

    def with_bigrams(unigrams: Column) -> Column:
        next_tokens = F.slice(unigrams, 2, F.size(unigrams))
        return F.concat(
            unigrams,
            F.transform(
                next_tokens, lambda token, i: F.concat(unigrams[i], F.lit(" "), token)
            ),
        )

    return let(tokens, with_bigrams)


def split_delimited(text: ColumnOrName, separator: str = ",") -> Column:
    """Split a delimited string, trimming spaces and dropping empty entries. Null yields an empty array."""
    parts = F.split(null_to_empty(text), escape_regex(separator))
    return F.array_remove(F.transform(parts, lambda part: F.trim(part)), "")


def chunks(text: ColumnOrName, size: int) -> Column:
    """Split the text into consecutive chunks of ``size`` code points. The last chunk may be shorter."""
    return all_matches(text, f"(?s).{{1,{size}}}")


def split_at_keywords(text: ColumnOrName, keywords: Sequence[str]) -> Column:
    """Split the text on keywords from left to right, keeping the keywords as separate elements."""
    keyword_pattern = any_of_pattern(keywords)
    return all_matches(text, f"(?s){keyword_pattern}|(?:(?!{keyword_pattern}).)++")


def contains_any(text: ColumnOrName, substrings: Sequence[str]) -> Column:
    """Check whether the text contains any of the substrings."""
    return as_column(text).rlike(any_of_pattern(substrings))


def count_occurrences(text: ColumnOrName, substring: str) -> Column:
    """Count the non-overlapping occurrences of ``substring``."""
    return (
        (F.length(text) - F.length(F.replace(text, F.lit(substring), F.lit(""))))
        / len(substring)
    ).cast("int")


def count_characters(text: ColumnOrName, alphabet: str) -> Column:
    """Count the characters that belong to ``alphabet``."""
    return F.regexp_count(text, F.lit(f"[{escape_regex(alphabet)}]"))


def strip_punctuation(text: ColumnOrName, replacement: str = "") -> Column:
    """Remove ASCII punctuation, or replace each mark with the single character ``replacement``."""
    return F.translate(text, ASCII_PUNCTUATION, replacement * len(ASCII_PUNCTUATION))


def strip_brackets(text: ColumnOrName) -> Column:
    """Remove each span from a '[' to the next ']'. An unclosed '[' removes the rest of the text."""
    return F.regexp_replace(text, r"\[[^\]]*+\]?", "")


def drop_words_with_prefix(text: ColumnOrName, prefix: str) -> Column:
    """Drop the words that start with ``prefix`` and join the rest with single spaces."""
    return F.array_join(
        F.filter(words(text), lambda word: ~word.startswith(prefix)), " "
    )


def truncate_after_stop(text: ColumnOrName, stops: Sequence[str]) -> Column:
    """Truncate the text just after a stop sequence, using the first entry of ``stops`` that occurs in it."""
    text = as_column(text)
    prefixes = [
        F.when(
            text.contains(stop), F.concat(F.substring_index(text, stop, 1), F.lit(stop))
        )
        for stop in stops
    ]
    return F.coalesce(*prefixes, text)


def truncate_before_stops(text: ColumnOrName, stops: Sequence[str]) -> Column:
    """Truncate the text just before each stop sequence, applying them in order."""
    for stop in stops:
        text = F.substring_index(text, stop, 1)
    return as_column(text)


def append_symbol_meanings(text: ColumnOrName, meanings: Mapping[str, str]) -> Column:
    """Append the meaning of each symbol found in the text, once per symbol, in the order of ``meanings``."""
    text = as_column(text)
    return F.concat_ws(
        " ",
        text,
        *(
            F.when(text.contains(symbol), meaning)
            for symbol, meaning in meanings.items()
        ),
    )


def extract_answer_index(
    text: ColumnOrName, prefix: str = "Answer:", letters: str = "ABCD"
) -> Column:
    """Return the zero-based index in ``letters`` of the first answer letter after ``prefix``, or null if none."""
    letter = first_match(
        text, rf"{escape_regex(prefix)}\s*+([{escape_regex(letters)}])", 1
    )
    return F.instr(F.lit(letters), letter) - 1


def extract_integer_pairs(text: ColumnOrName) -> Column:
    """Extract all '(x, y)' integer pairs as two-element arrays."""
    pairs = all_matches(text, r"\((-?[0-9]{1,18},\s*+-?[0-9]{1,18})\)", 1)
    return F.transform(pairs, lambda pair: F.split(pair, r",\s*").cast("array<bigint>"))


def words_to_digits(text: ColumnOrName, unknown_token: str = "None") -> Column:
    """Convert spelled-out digits to a digit string.

    Text that already contains a digit is only lowercased and stripped of punctuation and whitespace.
    """
    digit_map = constant(
        {word: str(digit) for digit, word in enumerate(DIGIT_WORDS)},
        "map<string,string>",
    )
    tokens = words(F.lower(strip_punctuation(text)))
    digits = F.transform(
        tokens,
        lambda word: F.coalesce(
            F.try_element_at(digit_map, word), F.lit(unknown_token)
        ),
    )
    return F.array_join(
        F.when(as_column(text).rlike("[0-9]"), tokens).otherwise(digits), ""
    )


def format_id(number: ColumnOrName, prefix: str, width: int = 5) -> Column:
    """Format an id as the prefix plus the number, zero-padded to at least ``width`` digits. Nulls are preserved."""
    return F.when(
        as_column(number).isNotNull(),
        F.concat(F.lit(prefix), F.format_string(f"%0{width}d", number)),
    )


def parse_id_suffix(identifier: ColumnOrName) -> Column:
    """Parse the integer after the last '_', or return null if there is no such suffix."""
    return F.regexp_extract(identifier, r"_([0-9]{1,18})\z", 1).try_cast("bigint")


def edit_error_rate(reference: ColumnOrName, hypothesis: ColumnOrName) -> Column:
    """Return the Levenshtein distance divided by the reference length. Equal strings skip the quadratic computation."""
    distance = F.when(as_column(reference) == as_column(hypothesis), 0).otherwise(
        F.levenshtein(reference, hypothesis)
    )
    return F.try_divide(distance, F.length(reference))
