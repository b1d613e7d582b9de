"""Split long texts into chunks so that a task's working memory does not scale with its longest document."""

import re
from collections.abc import Iterator

CHUNK_LENGTH = 1 << 18

_WHITESPACE_PATTERNS = {str: re.compile(r"[ \t-\r]"), bytes: re.compile(rb"[ \t-\r]")}


def chunk_text[Text: (str, bytes)](
    text: Text, length: int = CHUNK_LENGTH
) -> Iterator[Text]:
    """Split ``text`` at the first whitespace after every ``length`` characters or bytes, keeping words intact."""
    start = 0
    while whitespace := _WHITESPACE_PATTERNS[type(text)].search(text, start + length):
        yield text[start : whitespace.start()]
        start = whitespace.start()
    yield text[start:]
