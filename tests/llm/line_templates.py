"""Recursive pure-Python reference implementation of line deduplication."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

from tests.llm.corpora import words

LineTemplate = tuple[str, ...]


def masked(word: str) -> str:
    is_email_or_url = "@" in word or "://" in word or word.startswith("www.")
    return "<*>" if is_email_or_url else re.sub("[0-9]+([.,:/-][0-9]+)*", "<*>", word)


def has_enough_letters(template: LineTemplate) -> bool:
    return sum(map(str.isalpha, "".join(template))) >= 3 * " ".join(template).count(
        "<*>"
    )


def extract_template(line: str) -> LineTemplate:
    template = tuple(map(masked, words(line)))
    return template if has_enough_letters(template) else tuple(words(line))


def cluster_templates(
    templates: list[LineTemplate],
    doc_ids_by_template: dict[LineTemplate, set],
    least: int,
    max_depth: int,
) -> Iterator[list[LineTemplate]]:
    support = Counter()
    for template in templates:
        support.update(
            dict.fromkeys(enumerate(template), len(doc_ids_by_template[template]))
        )
    num_tokens = len(templates[0])
    signature_size = max(math.ceil(7 * num_tokens / 10), 5 if num_tokens > 5 else 1)
    by_signature = defaultdict(list)
    children = defaultdict(dict)
    for template in templates:
        frequent_tokens = [
            token_key
            for token_key in enumerate(template)
            if support[token_key] >= least
        ]
        if len(frequent_tokens) >= signature_size:
            signature = frozenset(
                sorted(frequent_tokens, key=support.get, reverse=True)[:signature_size]
            )
            by_signature[signature].append(template)
            children[min(frequent_tokens, key=support.get)][template] = signature
    yield from (cluster for cluster in by_signature.values() if len(cluster) > 1)
    for child in children.values():
        if max_depth > 1 and len(set(child.values())) > 1:
            yield from cluster_templates(
                list(child), doc_ids_by_template, least, max_depth - 1
            )


def cleaned(
    rows: list[tuple[int, str]], least: int = 5, max_depth: int = 2
) -> list[tuple[int, str, list[str]]]:
    """Deduplicate lines and return each row's ID, cleaned text and dropped templates."""
    min_id_by_text = {text: doc_id for doc_id, text in sorted(rows, reverse=True)}
    doc_ids_by_template = defaultdict(set)
    leaves = defaultdict(list)
    corpus_counts = Counter()
    for _, text in rows:
        for line in filter(words, text.split("\n")):
            doc_ids_by_template[template := extract_template(line)].add(
                min_id_by_text[text]
            )
            corpus_counts.update(
                [
                    len(template),
                    *(
                        (len(template), *token_key)
                        for token_key in enumerate(map(masked, words(line)))
                    ),
                ]
            )
    for template in doc_ids_by_template:
        leaves[len(template), *map(masked, template[:3])].append(template)

    candidates = {
        template: [(" ".join(template), doc_ids)] * (len(doc_ids) >= least)
        for template, doc_ids in doc_ids_by_template.items()
    }
    for cluster in (
        cluster
        for leaf in leaves.values()
        for cluster in cluster_templates(leaf, doc_ids_by_template, least, max_depth)
    ):
        merged_template = tuple(
            column[0] if len(set(column)) == 1 else "<*>" for column in zip(*cluster)
        )
        doc_ids = set().union(*map(doc_ids_by_template.get, cluster))
        fixed_tokens = [
            (len(merged_template), position, word)
            for position, word in enumerate(merged_template)
            if word != "<*>"
        ]
        num_lines = corpus_counts[len(merged_template)]
        token_probs = (
            (max(corpus_counts[token_key] - len(doc_ids), 0) + 1)
            / (num_lines - len(doc_ids) + 10)
            for token_key in fixed_tokens
        )
        min_support = (
            least
            if len(fixed_tokens) >= 5
            else 10 * max(least, num_lines * math.prod(token_probs))
        )
        for template in (
            cluster
            if has_enough_letters(merged_template) and len(doc_ids) >= min_support
            else ()
        ):
            candidates[template].append((" ".join(merged_template), doc_ids))

    def find_dropped_template(line: str, text: str) -> str | None:
        line_candidates = candidates.get(extract_template(line), [])
        ranked = sorted(
            (-len(doc_ids), template.count("<*>"), template, min(doc_ids))
            for template, doc_ids in line_candidates
        )
        return ranked[0][2] if ranked and ranked[0][3] != min_id_by_text[text] else None

    result = []
    for doc_id, text in rows:
        line_matches = [
            (line, find_dropped_template(line, text)) for line in text.split("\n")
        ]
        cleaned_text = "\n".join(
            line for line, template in line_matches if not template
        )
        result.append(
            (
                doc_id,
                cleaned_text,
                sorted({template for _, template in line_matches if template}),
            )
        )
    return result
