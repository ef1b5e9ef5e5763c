"""Incremental parser for a JSON object whose values are arrays.

Spark's JSON functions parse a whole value at once and return null if it is too large. This parser
decodes one entry at a time, so it also handles very large files and very long per-account lists.
"""

import json
import re
from collections.abc import Iterator
from itertools import count

_WHITESPACE_PATTERN = re.compile(r"[ \t\n\r]*")


class InvalidDocumentError(ValueError):
    """Raised when a document cannot be parsed as a JSON object. The message is the rejection reason."""


def iter_list_entries(text: str) -> Iterator[tuple[str, int, object]]:
    """Yield the key, 1-based position and value of each entry in the top-level arrays of the object ``text``.

    Numbers are returned as strings. ``InvalidDocumentError`` can be raised at any point, even after the last entry.
    """
    cursor, seen_keys = _Cursor(text), set()
    if not cursor.skip("{"):
        cursor.value()
        cursor.expect_end()
        raise InvalidDocumentError("not_an_object")
    for _ in cursor.members("}"):
        key = cursor.key()
        if key in seen_keys:
            raise InvalidDocumentError("repeated_key")
        seen_keys.add(key)
        if cursor.skip("["):
            yield from (
                (key, position, cursor.value()) for position in cursor.members("]")
            )
        else:
            cursor.value()
    cursor.expect_end()


class _Cursor:
    """Tracks the current offset in a JSON string, always advancing past whitespace."""

    def __init__(self, text: str):
        self._text = text
        self._decoder = json.JSONDecoder(
            parse_int=str,
            parse_float=str,
            parse_constant=lambda _: self._require(False),
        )
        self._move_to(0)

    def skip(self, token: str) -> bool:
        is_next = self._text.startswith(token, self._place)
        if is_next:
            self._move_to(self._place + 1)
        return is_next

    def members(self, closing_token: str) -> Iterator[int]:
        if self.skip(closing_token):
            return
        for position in count(1):
            yield position
            if self.skip(closing_token):
                return
            self._require(self.skip(","))

    def key(self) -> str:
        self._require(self._text.startswith('"', self._place))
        key = self.value()
        self._require(self.skip(":"))
        return key

    def value(self) -> object:
        try:
            value, end = self._decoder.raw_decode(self._text, self._place)
        except json.JSONDecodeError as error:
            raise InvalidDocumentError("invalid_json") from error
        except RecursionError as error:
            raise InvalidDocumentError("nested_too_deeply") from error
        self._move_to(end)
        return value

    def expect_end(self) -> None:
        self._require(self._place == len(self._text))

    def _move_to(self, offset: int) -> None:
        self._place = _WHITESPACE_PATTERN.match(self._text, offset).end()

    @staticmethod
    def _require(condition: bool) -> None:
        if not condition:
            raise InvalidDocumentError("invalid_json")
