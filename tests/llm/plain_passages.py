"""Reference near-duplicate passage detection on plain strings, without MinHash or somasift code."""

import math
from collections import defaultdict

N_WORDS = 50
N_SHINGLES = 46
THRESHOLD = 0.75


def find_near_duplicate_words(
    words_by_doc: dict[int, list[str]], match_endpoints: bool
) -> set[tuple[int, int]]:
    """Return (doc_id, position) of each word in a 50-word window similar to one in a lower-ID doc.

    With `match_endpoints`, the two passages must also have the same first and last words.
    """
    shingles_by_doc = {}
    inverted_index = defaultdict(list)
    duplicate_words = set()

    def is_near_duplicate(doc_id, start):
        shingles = set(shingles_by_doc[doc_id][start : start + N_SHINGLES])
        # Prefix filter: a match lacks at most a quarter of these shingles, so it must contain at
        # least one from any larger subset.
        prefix_size = len(shingles) - math.ceil(THRESHOLD * len(shingles)) + 1
        prefix = sorted(shingles, key=lambda shingle: len(inverted_index[shingle]))[
            :prefix_size
        ]
        for source_id, source_start in {
            (source_id, source_start)
            for shingle in prefix
            for source_id, pos in inverted_index[shingle]
            for source_start in range(max(pos - N_SHINGLES + 1, 0), pos + 1)
            if source_start + N_WORDS <= len(words_by_doc[source_id])
        }:
            words, source_words = words_by_doc[doc_id], words_by_doc[source_id]
            if not match_endpoints or all(
                words[start + n] == source_words[source_start + n]
                for n in (0, N_WORDS - 1)
            ):
                source_shingles = set(
                    shingles_by_doc[source_id][source_start : source_start + N_SHINGLES]
                )
                if len(shingles & source_shingles) >= THRESHOLD * len(
                    shingles | source_shingles
                ):
                    return True
        return False

    for doc_id, words in sorted(words_by_doc.items()):
        shingles_by_doc[doc_id] = list(
            map(" ".join, zip(*(words[n:] for n in range(5))))
        )
        for start in range(len(words) - N_WORDS + 1):
            if is_near_duplicate(doc_id, start):
                duplicate_words.update(
                    (doc_id, pos) for pos in range(start, start + N_WORDS)
                )
        for pos, shingle in enumerate(shingles_by_doc[doc_id]):
            inverted_index[shingle].append((doc_id, pos))
    return duplicate_words
