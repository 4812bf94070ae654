"""Render chat turns of typed content parts as text, and parse that text back into turns.

A turn is ``<s>role\\ncontent</s>``. Text parts are inlined, and every image, audio clip and
document becomes a placeholder such as ``<image>``, which a trainer later expands into that
attachment's tokens. Special tokens in text are escaped to prevent turn injection.
"""

import math
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from typing import Any, NamedTuple

# Every part has a ``type``; the other fields are set where applicable.
PART_SCHEMA = "struct<type string, text string, uri string, width int, height int, seconds double, pages int>"
Part = Mapping[str, Any]

PLACEHOLDERS = {"image": "<image>", "audio": "<audio>", "document": "<document>"}

_MAX_MEDIA_AMOUNT = 1 << 24
_ESCAPE_START = "&#"
_ESCAPED = re.compile(r"&#(\d+);")


class Attachment(NamedTuple):
    """A media attachment and the code point offset of its placeholder."""

    type: str
    uri: str | None
    position: int
    n_tokens: int

    @property
    def end(self) -> int:
        """The exclusive end offset of the placeholder."""
        return self.position + len(PLACEHOLDERS[self.type])


@dataclass(frozen=True)
class ChatTemplate:
    """Defines the turn delimiters, reserved special tokens and token costs of media."""

    turn_start: str = "<s>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<unk>")
    trained_role: str = "assistant"
    image_tile_side: int = 512
    tokens_per_image_tile: int = 256
    tokens_per_audio_second: int = 25
    tokens_per_document_page: int = 512

    def escape(self, text: str) -> str:
        """Replace the first character of every control string with ``&#<code point>;``."""
        return self._control_starts.sub(lambda match: f"&#{ord(match[0])};", text)

    def unescape(self, text: str) -> str:
        """Reverse ``escape``."""
        return _ESCAPED.sub(lambda match: chr(int(match[1])), text)

    def header(self, role: str) -> str:
        """Return the turn header: the start delimiter, the escaped role and a newline."""
        return self.turn_start + self.escape(role).replace("\n", "&#10;") + "\n"

    def flatten(self, parts: Iterable[Part | None]) -> tuple[str, list[Attachment]]:
        """Return a turn's rendered content and its attachments in order."""
        flattener = _TurnFlattener(self)
        for part in filter(None, parts):
            flattener.visit(part)
        return flattener.finish()

    def read_turns(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Parse formatted text, yielding the role and content of each turn."""
        for turn in formatted.split(self.turn_end)[:-1]:
            role, _, content = turn.removeprefix(self.turn_start).partition("\n")
            yield self.unescape(role), self.unescape(content)

    @cached_property
    def _control_starts(self) -> re.Pattern:
        markers = self.turn_start, self.turn_end, *PLACEHOLDERS.values()
        control_strings = *markers, *self.reserved, _ESCAPE_START
        return re.compile(
            "|".join(
                f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in control_strings
            )
        )


class _TurnFlattener:
    """Visitor that renders the parts of a turn in order.

    Adjacent text parts are escaped together because a control string may span the boundary between
    them.
    """

    def __init__(self, template: ChatTemplate):
        self._template = template
        self._texts: list[str] = []
        self._written: list[str] = []
        self._length = 0
        self._attachments: list[Attachment] = []

    def visit(self, part: Part) -> None:
        visitors = {
            "text": self.visit_text,
            "image": self.visit_image,
            "audio": self.visit_audio,
            "document": self.visit_document,
        }
        fallback = self.visit_document if part.get("uri") else self.visit_text
        visitors.get(part["type"], fallback)(part)

    def visit_text(self, part: Part) -> None:
        self._texts.append(part.get("text") or "")

    def visit_image(self, part: Part) -> None:
        tile_size = self._template.image_tile_side
        n_tiles = _count_units(part.get("width"), 1 / tile_size) * _count_units(
            part.get("height"), 1 / tile_size
        )
        self._attach("image", part, n_tiles * self._template.tokens_per_image_tile)

    def visit_audio(self, part: Part) -> None:
        n_tokens = _count_units(
            part.get("seconds"), self._template.tokens_per_audio_second
        )
        self._attach("audio", part, n_tokens)

    def visit_document(self, part: Part) -> None:
        n_pages = _count_units(part.get("pages"), 1)
        self._attach(
            "document", part, n_pages * self._template.tokens_per_document_page
        )

    def finish(self) -> tuple[str, list[Attachment]]:
        self._write_texts()
        return "".join(self._written), self._attachments

    def _attach(self, media_type: str, part: Part, n_tokens: int) -> None:
        self._write_texts()
        self._attachments.append(
            Attachment(media_type, part.get("uri"), self._length, n_tokens)
        )
        self._write(PLACEHOLDERS[media_type])

    def _write_texts(self) -> None:
        self._write(self._template.escape("".join(self._texts)))
        self._texts = []

    def _write(self, text: str) -> None:
        self._written.append(text)
        self._length += len(text)


def _count_units(amount: float | None, rate: float) -> int:
    """Return ``amount * rate`` rounded up, or 1 if ``amount`` is missing or out of range."""
    if amount is None or not 0 < amount < _MAX_MEDIA_AMOUNT:
        return 1
    return max(math.ceil(round(amount * rate, 6)), 1)
