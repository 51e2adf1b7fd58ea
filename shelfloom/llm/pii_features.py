"""Generate candidate PII segments for a line and extract their span-level features."""

import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from itertools import accumulate

from shelfloom.llm.pii_patterns import Span
from shelfloom.llm.semi_crf import Segment

MAX_ENTITY_TOKENS = 6

TOKEN = re.compile(r"\w+(?:[./+-]\w+)*|\S")
# An entity must contain the last character of a trigger: a digit or @, a second capitalised word, a name after
# a title or greeting, or an assigned value. The regex behaves the same in Python and Arrow.
PII_PREFILTER = re.compile(
    r"""[0-9@]|[A-ZÀ-Þ][a-zß-ÿ]+ [A-ZÀ-Þ][a-zß-ÿ]|(?:Mrs?|Ms|Dr|Prof|Sra?)\. [A-ZÀ-Þ]|[=:] ?["']?[A-Za-z]"""
)

# Context cue words, grouped by class. All other words are represented by their word shape.
WORD_CLASSES = {
    "title": "mr mrs ms miss dr prof herr frau monsieur madame señor señora sr sra",
    "person": "name named dear signed sincerely regards contact author patient customer attn",
    "first_name": (
        "ahmed aisha alice amelia ana andrea anna antonio camille carlos carmen chen claire daniel david elena "
        "elizabeth emily emma fatima francisco george hannah hans hiroshi isabel ivan james jane jean jennifer john "
        "jorge josé juan julia karen klaus laura linda lucas luis marie maria mary michael mohammed olga olivia "
        "omar pablo paul peter pierre priya raj richard robert sarah sofia sophie stefan susan thomas wei william"
    ),
    "street": "street road avenue ave lane drive boulevard blvd court square rue calle avenida straße platz",
    "secret": "token password passwd pwd secret key apikey api_key access_token secret_key client_secret bearer",
    "account": "account acct iban card konto compte cuenta",
    "telephone": "call phone tel telephone mobile cell fax telefon téléphone teléfono",
    "identity": "ssn passport",
    "birth": "born birth birthday dob geboren née nacido nacida",
    "impersonal": "order invoice version isbn tracking commit checksum page ticket serial released published license",
}
_WORD_TO_CLASS = {
    word: name for name, words in WORD_CLASSES.items() for word in words.split()
}
_CUE_DISTANCE = 4


class TokenizedLine:
    """A tokenized line of text. Tokens within `known_spans` are excluded from candidate segments."""

    def __init__(self, text: str, known_spans: Iterable[Span]):
        tokens = list(TOKEN.finditer(text))
        self.starts = [token.start() for token in tokens]
        self.ends = [token.end() for token in tokens]
        self._words = [token[0] for token in tokens]
        self._clues = {
            bisect_right(self.starts, match.end() - 1) - 1
            for match in PII_PREFILTER.finditer(text)
        }
        self._known = {
            token_idx: kind
            for kind, start, end in known_spans
            for token_idx in range(
                bisect_right(self.ends, start), bisect_right(self.starts, end - 1)
            )
        }

    def segments(self) -> Iterator[Segment]:
        """Yield segments of up to MAX_ENTITY_TOKENS tokens that contain a trigger and have a word at both ends."""
        triggers = self._clues - self._known.keys()
        for start in sorted(
            {
                max(trigger - offset, 0)
                for trigger in triggers
                for offset in range(MAX_ENTITY_TOKENS)
            }
        ):
            if self._words[start][0].isalnum() or self._words[start] == "(":
                yield from self._segments_from(start)

    def _segments_from(self, start: int) -> Iterator[Segment]:
        words = self._words[start : start + MAX_ENTITY_TOKENS]
        left_labels = [
            self._label(start - offset) for offset in range(1, _CUE_DISTANCE + 1)
        ]
        labels = [self._label(start + offset) for offset in range(len(words) + 1)]
        # The left context runs from the nearest cue word up to the segment, e.g. secret = "
        cue_distance = next(
            (
                offset
                for offset, label in enumerate(left_labels, start=1)
                if label in WORD_CLASSES
            ),
            0,
        )
        cue = left_labels[cue_distance - 1] if cue_distance else ""
        left_context = " ".join(left_labels[:cue_distance])
        digit_counts = list(accumulate(sum(map(str.isdigit, word)) for word in words))
        has_trigger = False
        for last_idx, word in enumerate(words):
            if start + last_idx in self._known:
                return
            has_trigger |= start + last_idx in self._clues
            if has_trigger and word[-1].isalnum():
                pattern = " ".join(labels[: last_idx + 1])
                num_digits = min(digit_counts[last_idx], 24)
                coarse_shape = " ".join(
                    sorted(
                        {label.rstrip("0123456789") for label in labels[: last_idx + 1]}
                    )
                )
                features = (
                    f"tokens {last_idx + 1}",
                    f"pattern {pattern}",
                    f"outline {coarse_shape}",
                    f"digits {num_digits} in {coarse_shape}",
                    f"cue {cue} to {pattern}",
                    f"cue {cue} to digits {num_digits}",
                    f"lead-in {left_context}",
                    f"lead-in {left_context} to {coarse_shape}",
                    f"first {labels[0]}",
                    f"last {labels[last_idx]}",
                    f"opens {left_labels[0]} {labels[0]}",
                    f"closes {labels[last_idx]} {labels[last_idx + 1]}",
                )
                yield Segment(start, start + last_idx + 1, features)

    def _label(self, token_idx: int) -> str:
        if not 0 <= token_idx < len(self._words):
            return "edge"
        return self._known.get(token_idx) or get_word_label(self._words[token_idx])


def get_word_label(word: str) -> str:
    """Return the word's class, falling back to its word shape."""
    if (word_class := _WORD_TO_CLASS.get(word.lower())) and (
        word_class != "first_name" or word[0].isupper()
    ):
        return word_class
    if word.isalpha():
        return (
            "lower"
            if word.islower()
            else "capital" if word.istitle() else "upper" if word.isupper() else "mixed"
        )
    if word.isdigit():
        return f"number{min(len(word), 20)}"
    if len(word) == 1:
        return word if word in "()=:\"',." else "sign"
    if not any(map(str.isalpha, word)):
        return re.sub(r"\d", "d", word) if len(word) <= 20 else "figures"
    return (
        f"code{min(len(word) // 8, 3)}" if any(map(str.isdigit, word)) else "compound"
    )
