"""The tags of well-formed XML text with their paths and values, as expressions in the JVM.

No schema is needed, and nothing recurses, so names may be as many and as deep as they like.
"""

from __future__ import annotations

import operator

from pyspark.sql import Column
from pyspark.sql import functions as F

from regmill.functions.arrays import let, prefix_scan
from regmill.schemas.lexical import XML_WHITESPACE

_QUOTED = r"""(?:"[^"]*+"|'[^']*+')"""
_TAG = rf"""<[^!?](?:[^>"']++|{_QUOTED})*+>"""
_COMMENT_OR_PI = r"<!--.*?-->|<\?.*?\?>"
_TAG_WITH_DATA = (
    rf"(?s){_COMMENT_OR_PI}|({_TAG}(?:[^<]++|<!\[CDATA\[.*?\]\]>|{_COMMENT_OR_PI})*+)"
)
_ATTRIBUTE = rf"\s([^\s=]++)\s*+=\s*+({_QUOTED})"


def extract_tags(document: Column, row_tag: str) -> Column:
    """An array with a struct for each tag, in order.

    `steps` are the local names from below the root down to the tag's element, and `parent` is the
    place of the start tag above it. An empty-element tag `opens` and `closes` at once. The start
    tag of a childless element has its `text`, unless that is blank; `attributes` have `name` and
    `value`. Within an outermost `row_tag` element, `row_level` is that element's number of steps
    and `row_no` its place among the rows. Elsewhere they are 0 and null.
    """
    pieces = F.array_remove(
        F.regexp_extract_all(document, F.lit(_TAG_WITH_DATA), 1), ""
    )

    def rooted(found: Column) -> Column:
        wrapped = F.concat(F.lit(["<root>"]), found, F.lit(["</root>"]))
        return F.when(
            _extract_local_name(F.get(found, 0)) == row_tag, wrapped
        ).otherwise(found)

    tags = F.transform(let(pieces, rooted), _parse_tag)
    return let(
        let(tags, lambda known: _add_tag_paths(known, row_tag)), _add_row_numbers
    )


def _extract_local_name(piece: Column) -> Column:
    return F.substring_index(F.regexp_extract(piece, r"^</?([^\s/>]+)", 1), ":", -1)


def _parse_tag(piece: Column) -> Column:
    def described(markup: Column) -> Column:
        is_end = markup.startswith("</")
        return F.struct(
            _extract_local_name(markup).alias("name"),
            (~is_end).alias("opens"),
            (is_end | markup.endswith("/>")).alias("closes"),
            F.when(markup.contains("="), _parse_attributes(markup))
            .otherwise(F.array())
            .alias("attributes"),
            F.substr(piece, F.length(markup) + 1).alias("data"),
        )

    return let(F.regexp_extract(piece, _TAG, 0), described)


def _parse_attributes(markup: Column) -> Column:
    def attribute(name: Column, quoted: Column) -> Column:
        plain = quoted.substr(F.lit(2), F.length(quoted) - 2)
        value = _decode_text(
            plain, F.concat(F.lit("<a v="), quoted, F.lit("/>")), "a/@v"
        )
        found = F.struct(
            F.substring_index(name, ":", -1).alias("name"), value.alias("value")
        )
        return F.when(F.substring_index(name, ":", 1) != "xmlns", found)

    names, values = (
        F.regexp_extract_all(markup, F.lit(_ATTRIBUTE), group) for group in (1, 2)
    )
    return F.array_compact(F.zip_with(names, values, attribute))


def _decode_text(written: Column, as_document: Column, xpath: str) -> Column:
    """Trimmed text. The XML parser is asked only where it could make a difference."""
    parsed = F.xpath_string(as_document, F.lit(xpath))
    text = F.when(written.rlike(r"[&<]|\S *+[\t\r\n]\s*+\S"), parsed).otherwise(written)
    return F.btrim(text, F.lit(XML_WHITESPACE))


def _add_tag_paths(tags: Column, row_tag: str) -> Column:
    """What a run of tags does to the stack of open elements is to pop some and then push others."""

    def effect(popped: Column, pushed: Column) -> Column:
        return F.struct(popped.alias("popped"), pushed.alias("pushed"))

    def own_effect(tag: Column, place: Column) -> Column:
        pushed = F.array_repeat(place, (~tag["closes"]).cast("int"))
        return effect((~tag["opens"]).cast("int"), pushed)

    def both(first: Column, second: Column) -> Column:
        left = F.size(first["pushed"]) - second["popped"]
        stays = F.slice(first["pushed"], 1, F.greatest(left, F.lit(0)))
        return effect(
            first["popped"] - F.least(left, F.lit(0)), F.concat(stays, second["pushed"])
        )

    def located(tag: Column, place: Column, effects: Column) -> Column:
        before = F.coalesce(F.get(effects, place - 1)["pushed"], F.array())
        stack = F.when(tag["opens"], F.array_append(before, place)).otherwise(before)
        steps = F.transform(
            F.array_remove(stack, 0), lambda start: F.get(tags, start)["name"]
        )
        is_leaf = ~tag["closes"] & ~F.get(tags, place + 1)["opens"]
        text = _decode_text(
            tag["data"], F.concat(F.lit("<a>"), tag["data"], F.lit("</a>")), "a"
        )
        return let(
            steps,
            lambda names: F.struct(
                names.alias("steps"),
                F.try_element_at(stack, F.lit(-2)).alias("parent"),
                *(tag[name].alias(name) for name in ("opens", "closes", "attributes")),
                F.when(is_leaf, let(text, lambda own: F.when(own != "", own))).alias(
                    "text"
                ),
                F.array_position(names, row_tag).cast("int").alias("row_level"),
            ),
        )

    return let(
        prefix_scan(F.transform(tags, own_effect), both),
        lambda effects: F.transform(
            tags, lambda tag, place: located(tag, place, effects)
        ),
    )


def _add_row_numbers(tags: Column) -> Column:
    def starts_row(tag: Column) -> Column:
        is_row = (tag["row_level"] > 0) & (tag["row_level"] == F.size(tag["steps"]))
        return (is_row & tag["opens"]).cast("int")

    def with_number(tag: Column, rows: Column) -> Column:
        return tag.withField("row_no", F.when(tag["row_level"] > 0, rows - 1))

    return F.zip_with(
        tags, prefix_scan(F.transform(tags, starts_row), operator.add), with_number
    )
