"""Text templates used to detect common licenses."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """Reference text that assigns `label` to a document when a span scores at least `min_score`.

    A `min_score` of 1 requires an exact phrase match: the words must appear consecutively.
    """

    label: str
    text: str
    min_score: float = 0.7


def phrase_template(label: str, text: str) -> Template:
    return Template(label, text, min_score=1.0)


# Short phrases that indicate a license family.
KEY_PHRASES = (
    phrase_template("cc-by", "cc by"),
    phrase_template("gpl", "general public license"),
    phrase_template("reserved", "all rights reserved"),
)

# The names of public licenses and the opening words of their standard notices.
NOTICES = (
    phrase_template("agpl", "GNU Affero General Public License"),
    phrase_template("apache-2.0", "Apache License 2.0"),
    phrase_template("apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    Template("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    phrase_template("cc-by", "Creative Commons Attribution"),
    phrase_template("cc-by-nc", "CC BY-NC"),
    phrase_template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    phrase_template("cc-by-nd", "CC BY-ND"),
    phrase_template("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    phrase_template("cc-by-sa", "CC BY-SA"),
    phrase_template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    phrase_template("cc0", "CC0 1.0 Universal"),
    Template(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
    ),
    phrase_template("gpl-2.0", "GNU General Public License, version 2"),
    phrase_template("gpl-3.0", "GNU General Public License, version 3"),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    phrase_template("lgpl", "GNU Lesser General Public License"),
    phrase_template("mit", "the MIT License"),
    phrase_template("mit", "SPDX-License-Identifier: MIT"),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
    ),
    Template(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)

TEMPLATES = KEY_PHRASES + NOTICES
