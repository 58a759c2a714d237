"""Parse a single XML document inside a Spark task.

Spark's built-in XML reader is unsuitable here: it accepts a file with no closing root tag, returns
the records preceding a parse error, and does not report record positions. This module matches
names literally, without namespace processing, and never fetches external entities.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import chain, islice
from xml.etree.ElementTree import Element, TreeBuilder
from xml.parsers import expat

from tallystar.sources.raw_files import StoredFile

Document = str | bytes | StoredFile

# Chunk size, which limits how much XML is held in memory as a tree at once.
_CHUNK = 2**20
_PARSE_ERRORS = (expat.ExpatError, LookupError, ValueError)


def iter_records(document: Document, tag: str) -> Iterator[Element] | None:
    """Return an iterator over the ``tag`` elements at any depth, in document order.

    Return None unless the input is exactly one well-formed document in a supported encoding.
    Multi-chunk documents are never fully loaded into memory: they are validated in a fast pass
    that builds no tree, then streamed.
    """
    chunks = _iter_chunks(document)
    first_chunks = list(islice(chunks, 2))
    try:
        if len(first_chunks) < 2:
            return _parse_tree(first_chunks).iter(tag)
        _feed_parser(expat.ParserCreate(), chain(first_chunks, chunks))
    except _PARSE_ERRORS:
        return None
    return _stream_records(document, tag)


def count_tags(document: Document) -> Counter[str] | None:
    """Count elements by tag, or return None if the document is malformed."""
    parser, counts = expat.ParserCreate(), Counter()

    def count_element(tag: str, _: dict[str, str]) -> None:
        counts[tag] += 1

    parser.StartElementHandler = count_element
    try:
        _feed_parser(parser, _iter_chunks(document))
    except _PARSE_ERRORS:
        return None
    return counts


class FieldExtractor:
    """Reads the first match of several paths, such as ``sale/unitcost/@currency``, in one walk.

    A step like ``demo[1]`` leads only into the first element with that tag.
    """

    def __init__(self, paths: Iterable[str]):
        self._record, self._count = _Step(), 0
        for path in paths:
            step, (element_path, _, attribute) = self._record, path.partition("@")
            for segment in filter(None, element_path.split("/")):
                tag = segment.removesuffix("[1]")
                step = step.onward.setdefault(tag, _Step(only_first=tag != segment))
            step.columns.append((self._count, attribute))
            self._count += 1

    def of(self, record: Element) -> list[str | None]:
        values = [None] * self._count
        _extract_values([record], {record.tag: self._record}, values)
        return values


def iter_paths(record: Element) -> Iterator[str]:
    """Yield the path of every element and attribute within a record, once per occurrence."""
    stack = [("", record)]
    while stack:
        prefix, element = stack.pop()
        for name in element.keys():
            yield f"{prefix}@{name}"
        for child in element:
            yield prefix + child.tag
            stack.append((f"{prefix}{child.tag}/", child))


@dataclass
class _Step:
    only_first: bool = False
    columns: list[tuple[int, str]] = field(default_factory=list)
    onward: dict[str, "_Step"] = field(default_factory=dict)


def _extract_values(
    siblings: Sequence[Element], steps: dict[str, _Step], values: list
) -> None:
    # Iterate in reverse so that the first match in document order overwrites later ones.
    for element in siblings[::-1]:
        step = steps.get(element.tag)
        if step is None or (
            step.only_first and siblings.find(element.tag) is not element
        ):
            continue
        for index, attribute in step.columns:
            if attribute:
                values[index] = element.get(attribute)
            else:
                values[index] = (
                    "".join(element.itertext()) if len(element) else element.text or ""
                )
        if step.onward:
            _extract_values(element, step.onward, values)


def _iter_chunks(document: Document) -> Iterator[str | bytes]:
    if isinstance(document, str | bytes):
        return (
            document[start : start + _CHUNK]
            for start in range(0, len(document), _CHUNK)
        )
    return document.chunks(_CHUNK)


def _feed_parser(parser: "expat.XMLParserType", chunks: Iterable[str | bytes]) -> None:
    for chunk in chunks:
        parser.Parse(chunk)
    parser.Parse(b"", True)


def _parse_tree(chunks: Iterable[str | bytes]) -> Element:
    parser = expat.ParserCreate()
    builder = TreeBuilder()
    parser.buffer_text = True
    parser.StartElementHandler, parser.EndElementHandler = builder.start, builder.end
    parser.CharacterDataHandler = builder.data
    _feed_parser(parser, chunks)
    return builder.close()


def _stream_records(document: Document, tag: str) -> Iterator[Element]:
    parser = expat.ParserCreate()
    parser.buffer_text = True
    parsed_records: list[Element] = []
    builder, depth = TreeBuilder(), 0

    def handle_start(name: str, attributes: dict[str, str]) -> None:
        nonlocal builder, depth
        if not depth:
            if name != tag:
                return
            builder = TreeBuilder()
            parser.CharacterDataHandler = builder.data
        depth += 1
        builder.start(name, attributes)

    def handle_end(name: str) -> None:
        nonlocal depth
        if depth:
            element = builder.end(name)
            depth -= 1
            if not depth:
                parser.CharacterDataHandler = None
                parsed_records.extend(element.iter(tag))

    parser.StartElementHandler, parser.EndElementHandler = handle_start, handle_end
    for chunk in chain(_iter_chunks(document), [b""]):
        parser.Parse(chunk, not chunk)
        yield from parsed_records
        parsed_records.clear()
