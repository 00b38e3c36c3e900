"""Licence name and notice templates used by the licence scanner."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A reference text and the ``label`` assigned to documents that match it.

    With ``key_phrases`` it is a notice, which matches approximately but requires every key phrase.
    Without them it is a licence name, which must match word for word.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


# The names of four licence families.
NAMES = (
    Template("gpl", "GNU General Public License"),
    Template("apache", "Apache License"),
    Template("cc-by", "CC BY"),
    Template("mit", "MIT License"),
)

# Standard one-line notices, headers and opening grant clauses of common public licences.
NOTICES = (
    Template("all-rights-reserved", "All rights reserved", ("all rights reserved",)),
    Template(
        "agpl-3.0",
        "under the terms of the GNU Affero General Public License as published by the Free "
        "Software Foundation, either version 3 of the License",
        ("affero general public license", "version 3"),
    ),
    Template(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ("apache license", "2.0"),
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    Template(
        "bsd-3-clause",
        "nor the names of its contributors may be used to endorse or promote products derived "
        "from this software without specific prior written permission",
        ("endorse or promote", "written permission"),
    ),
    Template("cc-by-nc", "CC BY-NC", ("cc by nc",)),
    Template(
        "cc-by-nc", "Creative Commons Attribution-NonCommercial", ("noncommercial",)
    ),
    Template("cc-by-nd", "CC BY-ND", ("cc by nd",)),
    Template(
        "cc-by-nd", "Creative Commons Attribution-NoDerivatives", ("noderivatives",)
    ),
    Template("cc-by-sa", "CC BY-SA", ("cc by sa",)),
    Template(
        "cc-by-sa",
        "Creative Commons Attribution-ShareAlike",
        ("attribution sharealike",),
    ),
    Template("cc0-1.0", "CC0 1.0 Universal", ("cc0 1.0",)),
    Template(
        "gpl-2.0",
        "under the GNU General Public License, version 2",
        ("gnu general public license version 2",),
    ),
    Template(
        "gpl-2.0",
        "under the terms of the GNU General Public License as published by the Free Software "
        "Foundation; either version 2 of the License",
        ("gnu general public license", "version 2"),
    ),
    Template(
        "gpl-3.0",
        "under the GNU General Public License, version 3",
        ("gnu general public license version 3",),
    ),
    Template(
        "gpl-3.0",
        "under the terms of the GNU General Public License as published by the Free Software "
        "Foundation, either version 3 of the License",
        ("gnu general public license", "version 3"),
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with "
        "or without fee is hereby granted",
        ("with or without fee", "hereby granted"),
    ),
    Template(
        "lgpl",
        "under the terms of the GNU Lesser General Public License",
        ("lesser general public license",),
    ),
    Template("mit", "Released under the MIT License", ("under the mit license",)),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
        ("free of charge", "without restriction"),
    ),
    Template(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("mozilla public license", "2.0"),
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered software", "public domain"),
    ),
)
