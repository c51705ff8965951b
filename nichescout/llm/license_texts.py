"""Text templates for the names and standard notices of well-known licences."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A licence text whose key phrases must match exactly. With no key phrases, the full text must.

    Other words may be missing, or shifted by up to `slack` words from their expected position.
    `strength` is the score of a perfect match.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()
    slack: int = 0
    strength: float = 1.0


def _make_name_template(label: str, text: str) -> Template:
    return Template(label, text, strength=0.5)


def _make_notice_template(label: str, text: str, *key_phrases: str) -> Template:
    return Template(label, text, key_phrases, slack=4)


# The names of the four most common licence families.
FAMILY_NAMES = (
    _make_name_template("gpl", "GNU General Public License"),
    _make_name_template("apache", "Apache License"),
    _make_name_template("cc-by", "CC BY"),
    _make_name_template("mit", "MIT License"),
)

# Names of specific licences, and the opening words of their standard notices.
NOTICES = (
    Template("gpl-2.0", "GNU General Public License, version 2"),
    Template("gpl-3.0", "GNU General Public License, version 3"),
    *(
        _make_notice_template(
            f"gpl-{version}.0",
            "you can redistribute it and/or modify it under the terms of the GNU General Public"
            f" License as published by the Free Software Foundation, either version {version} of"
            " the License",
            "GNU General Public License",
            f"version {version}",
        )
        for version in (2, 3)
    ),
    _make_name_template("lgpl", "GNU Lesser General Public License"),
    _make_name_template("agpl", "GNU Affero General Public License"),
    _make_name_template("gfdl", "GNU Free Documentation License"),
    _make_notice_template(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        "Apache License",
        "2.0",
    ),
    _make_notice_template("mit", "Released under the MIT License", "MIT License"),
    _make_notice_template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        " software and associated documentation files (the Software), to deal in the Software"
        " without restriction",
        "hereby granted, free of charge",
        "without restriction",
    ),
    _make_notice_template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
        "source and binary forms",
        "are permitted",
    ),
    _make_notice_template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted",
        "with or without fee",
        "is hereby granted",
    ),
    _make_notice_template(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "Mozilla Public License",
        "2.0",
    ),
    _make_notice_template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        "unencumbered software",
        "public domain",
    ),
    _make_name_template("cc-by", "Creative Commons Attribution"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc-by-nc", "CC BY-NC"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    Template("cc0", "CC0 1.0"),
    _make_name_template("all-rights-reserved", "All rights reserved"),
)

TEMPLATES = FAMILY_NAMES + NOTICES
