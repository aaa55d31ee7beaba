"""Brute-force reference implementations of the operators, for in-memory lists of texts."""

import math
import re
from collections import Counter
from itertools import combinations, groupby

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def split_lowercase_words(text):
    return WORD_PATTERN.findall((text or "").encode().lower().decode())


def shingles(text, width=5):
    words = split_lowercase_words(text)
    return (
        {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        if words
        else set()
    )


def components(texts, percent=75, width=5):
    """Return each text's shingle count and the smallest index in its connected component of near duplicates."""
    shingle_sets, labels = [shingles(text, width) for text in texts], list(
        range(len(texts))
    )
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= percent * (len(left) + len(right) - overlap):
            low, high = sorted([labels[i], labels[j]])
            labels = (
                [low if label == high else label for label in labels]
                if low != high
                else labels
            )
    return [
        (len(shingle_set), label)
        for shingle_set, label in zip(shingle_sets, labels, strict=True)
    ]


def remove_repeats(texts, min_length):
    """Return each text's removed byte ranges and remaining bytes."""
    seen, results = set(), []
    for data in ((text or "").encode() for text in texts):
        covered = [False] * len(data)
        for start in range(len(data) - min_length + 1):
            if data[start : start + min_length] in seen:
                covered[start : start + min_length] = [True] * min_length
            seen.add(data[start : start + min_length])
        runs = [
            list(run)
            for is_covered, run in groupby(range(len(data)), covered.__getitem__)
            if is_covered
        ]
        kept_bytes = bytes(
            byte
            for byte, is_covered in zip(data, covered, strict=True)
            if not is_covered
        )
        results.append(
            ([{"start": run[0], "end": run[-1] + 1} for run in runs], kept_bytes)
        )
    return results


def find_maximal_repeats(strings, min_length):
    """Return the length and occurrences of every repeat that cannot be extended to the left or right."""
    occurrences_by_substring = {}
    for string_index, string in enumerate(strings):
        for start, end in combinations(range(len(string) + 1), 2):
            occurrences_by_substring.setdefault(string[start:end], []).append(
                (string_index, start)
            )

    def is_maximal(occurrences, offset):
        adjacent = [
            strings[i][pos + offset] if 0 <= pos + offset < len(strings[i]) else None
            for i, pos in occurrences
        ]
        return None in adjacent or len(set(adjacent)) > 1

    return {
        (len(repeat), frozenset(occurrences))
        for repeat, occurrences in occurrences_by_substring.items()
        if len(repeat) >= min_length
        and len(occurrences) > 1
        and is_maximal(occurrences, -1)
        and is_maximal(occurrences, len(repeat))
    }


def compute_text_stats(text):
    """Count words, code points in words, symbols, duplicate lines, and words in repeated trigrams."""
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def compute_lm_scores(texts, held_out, order):
    """Return token, known-token and training-token counts, and add-one and deleted-interpolation scores, per text."""
    padded = [
        [" start"] * (order - 1) + split_lowercase_words(text) + [" end"]
        for text in texts
    ]
    ngrams_by_doc = [
        [tuple(tokens[end - order : end]) for end in range(order, len(tokens) + 1)]
        for tokens in padded
    ]

    def count_ngrams(ngrams):
        counts = Counter(ngram[-n:] for ngram in ngrams for n in range(1, order + 1))
        return counts, Counter(
            ngram[-n:-1] for ngram in ngrams for n in range(1, order + 1)
        )

    train_docs = [
        doc_ngrams
        for doc_ngrams, is_held_out in zip(ngrams_by_doc, held_out, strict=True)
        if not is_held_out
    ]
    ngram_counts, context_counts = count_ngrams(
        [ngram for doc_ngrams in train_docs for ngram in doc_ngrams]
    )
    vocab_size = sum(len(ngram) == 1 for ngram in ngram_counts)
    weights = {}
    empty_counts = count_ngrams([])

    def estimate_mle(ngram, n, deleted_counts):
        context_count = context_counts[ngram[-n:-1]] - deleted_counts[1][ngram[-n:-1]]
        return (ngram_counts[ngram[-n:]] - deleted_counts[0][ngram[-n:]]) / max(
            context_count, 1
        ), context_count.bit_length()

    def interpolate(ngram, n, deleted_counts):
        if n == 0:
            return 1 / (vocab_size + 1)
        mle, bucket = estimate_mle(ngram, n, deleted_counts)
        weight = weights.get((n, bucket), 0.5) if bucket else 0
        return weight * mle + (1 - weight) * interpolate(ngram, n - 1, deleted_counts)

    for n in range(1, order + 1):
        ratios_by_bucket = {}
        for doc_ngrams in train_docs:
            deleted_counts = count_ngrams(doc_ngrams)
            for ngram in doc_ngrams:
                mle, bucket = estimate_mle(ngram, n, deleted_counts)
                ratios_by_bucket.setdefault(bucket, Counter())[
                    mle / interpolate(ngram, n - 1, deleted_counts)
                ] += 1
        for bucket, ratios in ratios_by_bucket.items():
            weight = 0.5
            for _ in range(200):
                expected_count = sum(
                    count * weight * ratio / (weight * ratio + 1 - weight)
                    for ratio, count in ratios.items()
                )
                weight = (expected_count + 0.5) / (ratios.total() + 1)
            weights[n, bucket] = weight

    return [
        (
            len(doc_ngrams),
            sum(ngram_counts[ngram[-1:]] > 0 for ngram in doc_ngrams),
            context_counts[()],
            sum(
                math.log10(
                    (ngram_counts[ngram[-1:]] + 1)
                    / (context_counts[()] + vocab_size + 1)
                )
                for ngram in doc_ngrams
            ),
            sum(
                math.log10(interpolate(ngram, order, empty_counts))
                for ngram in doc_ngrams
            ),
        )
        for doc_ngrams in ngrams_by_doc
    ]
