"""Extract repeated records from HTML.

Spark has no HTML parser and scraped pages are not well-formed XML, so this step runs in
Python workers on Arrow batches. All downstream processing stays in the JVM.
"""

import re
import sys
from collections import defaultdict
from collections.abc import Callable, Mapping
from functools import lru_cache, partial
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# HTML elements that never have content or an end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)

# Tokenizing in a single regex pass is several times faster than the standard library's parser.
_TOKEN = re.compile(
    r"""
      <!--.*?(?:-->|\Z) | <(script|style)[\s/>].*?(?:</\1\s*>|\Z) | <[!?][^>]*>?  # skipped
    | </([a-z][^\s/>]*)[^>]*>?                                                    # end tag
    | <([a-z](?:[^>=]++|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>                            # start tag
    | <[a-z].*                                                                    # cut off
    | (.[^<]*)                                                                    # text
    """,
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_NAME_AND_VALUE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)


class Selector(NamedTuple):
    """Matches elements by tag name and, optionally, by CSS class or role."""

    tag: str
    css_class: str | None = None
    role: str | None = None

    def accepts(self, tag: str, attributes: Mapping[str, str]) -> bool:
        if tag != self.tag or (self.role and attributes.get("role") != self.role):
            return False
        return (
            not self.css_class or self.css_class in attributes.get("class", "").split()
        )


class Field(NamedTuple):
    """Extracts the full text or an attribute of a record's nth matching element (-1 for last)."""

    selector: Selector
    nth: int = 0
    attribute: str | None = None

    def value_in(self, record: Mapping[Selector, list]) -> str | None:
        try:
            attributes, text_parts = record[self.selector][self.nth]
        except IndexError:
            return None
        return (
            attributes.get(self.attribute)
            if self.attribute
            else "".join(map(unescape, text_parts))
        )


def _read_start_tag(
    selectors: set[Selector], raw_tag: str
) -> tuple[str, dict, list[Selector]]:
    """Parse a start tag and return its name, attributes and matching selectors."""
    (tag, *_), *pairs = _NAME_AND_VALUE.findall(raw_tag)
    tag = tag.lower()
    attributes = {name.lower(): unescape("".join(value)) for name, *value in pairs}
    return (
        tag,
        attributes,
        [selector for selector in selectors if selector.accepts(tag, attributes)],
    )


def _find_records(
    page: str, record_selector: Selector, read_start_tag: Callable
) -> list[dict]:
    """Return one dict per record, mapping selectors to their matches' attributes and text parts.

    An element belongs only to the innermost open record, so records never share a value even
    when end tags are missing. An end tag also closes any unclosed elements nested inside it.
    """
    records = []
    open_tags = []
    context_stack = []
    open_counts = defaultdict(int)
    record, text_buffers = None, ()
    for _, end_tag, start_tag, text in _TOKEN.findall(page):
        if start_tag:
            tag, attributes, matched_selectors = read_start_tag(start_tag)
            if tag in _VOID_TAGS:
                continue
            open_tags.append(tag)
            open_counts[tag] += 1
            context_stack.append((record, text_buffers))
            for selector in matched_selectors:
                if selector == record_selector:
                    record, text_buffers = defaultdict(list), ()
                    records.append(record)
                elif record is not None:
                    text_buffers = (*text_buffers, [])
                    record[selector].append((attributes, text_buffers[-1]))
            if start_tag.endswith((f"{tag}/", " /", '"/', "'/")):
                end_tag = tag
        if end_tag and open_counts[tag := end_tag.lower()]:
            closed_tag = None
            while closed_tag != tag:
                closed_tag, (record, text_buffers) = (
                    open_tags.pop(),
                    context_stack.pop(),
                )
                open_counts[closed_tag] -= 1
        elif text:
            for buffer in text_buffers:
                buffer.append(text)
    return records


def extract_html_records(
    html: Column, record_selector: Selector, fields: Mapping[str, Field]
) -> Column:
    """Return an array with one ``fields`` struct per ``record_selector`` match, in document order.

    HTML entities are decoded, and comments and scripts are ignored. A field is null if its
    element or attribute is missing.
    """
    selectors = {record_selector, *(field.selector for field in fields.values())}
    arrow_type = pa.list_(pa.struct(dict.fromkeys(fields, pa.string())))

    @F.arrow_udf(f"array<struct<{', '.join(f'{name}: string' for name in fields)}>>")
    def parse_pages(pages: pa.Array) -> pa.Array:
        read_start_tag = lru_cache(maxsize=4096)(partial(_read_start_tag, selectors))

        def parse_page(page: str | None) -> list[dict]:
            records = _find_records(page or "", record_selector, read_start_tag)
            return [
                {name: field.value_in(record) for name, field in fields.items()}
                for record in records
            ]

        # Convert to Arrow one page at a time, as records use far more memory as Python objects.
        page_arrays = [
            pa.array([parse_page(page.as_py())], arrow_type) for page in pages
        ]
        return (
            pa.concat_arrays(page_arrays) if page_arrays else pa.array([], arrow_type)
        )

    return parse_pages(html)


# Pickle this module by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
