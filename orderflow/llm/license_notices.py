"""Licence notice templates and the synthetic training paragraphs generated from them."""

import random
import re
from collections.abc import Iterator

NONE, UNKNOWN = "none", "unknown"

# Names and identifiers used to cite each family of public licences.
LICENSE_NAMES = {
    "MIT": ("MIT License", "MIT Licence", "Expat License", "MIT"),
    "BSD": ("BSD License", "BSD 3-Clause License", "BSD-2-Clause", "BSD-style license"),
    "Apache": (
        "Apache License, Version 2.0",
        "Apache License",
        "Apache-2.0",
        "Apache 2 license",
    ),
    "MPL": ("Mozilla Public License, v. 2.0", "Mozilla Public License", "MPL-2.0"),
    "GPL": (
        "GNU General Public License",
        "GNU General Public License, version 2",
        "GNU General Public License, version 3",
        "GNU GPL",
        "GPL-2.0-only",
        "GPL-3.0-or-later",
        "GPLv2",
        "GPLv3",
        "GPL",
    ),
    "LGPL": (
        "GNU Lesser General Public License",
        "GNU Lesser General Public License, version 3",
        "GNU Library General Public License, version 2",
        "LGPL-2.1",
        "LGPL",
    ),
    "AGPL": (
        "GNU Affero General Public License",
        "GNU Affero General Public License, version 3",
        "AGPL-3.0",
        "AGPL",
    ),
    "CC-BY": (
        "Creative Commons Attribution 4.0 International License",
        "Creative Commons Attribution License",
        "CC BY 3.0",
        "CC BY 4.0",
    ),
    "CC-BY-SA": (
        "Creative Commons Attribution-ShareAlike 4.0 International License",
        "Creative Commons Attribution-ShareAlike",
        "CC BY-SA",
        "CC BY-SA 4.0",
    ),
    "CC-BY-NC": (
        "Creative Commons Attribution-NonCommercial 4.0 International License",
        "Creative Commons Attribution-NonCommercial",
        "Creative Commons Attribution-NonCommercial-ShareAlike",
        "CC BY-NC",
        "CC BY-NC 4.0",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 4.0",
    ),
    "CC-BY-ND": (
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
        "Creative Commons Attribution-NoDerivs",
        "CC BY-ND",
        "CC BY-ND 4.0",
    ),
    "public-domain": (
        "CC0 1.0 Universal",
        "CC0",
        "Unlicense",
        "Public Domain Dedication",
    ),
}
CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")

# Identifying sentences from the licence texts and their standard headers.
LICENSE_PASSAGES = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
        "The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    "Apache": (
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain",
        "This work is in the public domain",
        "Dedicated to the public domain",
    ),
    "proprietary": (
        "All rights reserved",
        "Alle Rechte vorbehalten",
        "Tous droits réservés",
        "Todos los derechos reservados",
        "Proprietary and confidential",
        "No part of this publication may be reproduced without prior written permission",
    ),
}

# Common formats for citing a licence.
NOTICE_FORMATS = (
    "Licensed under {}",
    "Licensed under the {}",
    "Released under the {}",
    "Distributed under the terms of the {}",
    "This work is licensed under a {}",
    "This project is licensed under the {}",
    "Text is available under the {}",
    "Use of this source code is governed by a {} that can be found in the LICENSE file",
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the {} as published by the Free Software Foundation",
    "License: {}",
    "SPDX-License-Identifier: {}",
)

# Licences outside the known families, used to train the unknown class. Xxx is any unseen word.
UNKNOWN_LICENSE_NAMES = (
    "Xxx License",
    "Xxx Xxx Licence",
    "Xxx Public License",
    "Xxx Public License, Version 2.0",
    "Xxx Software License 1.0",
    "Xxx Xxx License, version 3",
    "Xxx-2.0",
    "GNU Free Documentation License",
)

# Hard negatives: prose that shares vocabulary with the notices but grants no licence.
NON_LICENSE_TEXTS = (
    "She studied at MIT and lost her driving license there",
    "The Apache server is under heavy load",
    "The general public can obtain a copy of this report free of charge",
    "All seats are reserved and human rights are under threat",
    "The album was released under the name of the band",
    "Version 2.0 of the software is available for all users",
    "This work is the first of a series that was published by the foundation",
    "Only licensed drivers may use the source of the river",
    "Er kam mit der Bahn und alle Rechte der Gäste gelten",
    "It is in the domain of creative people to modify the terms",
)

# English stop words, which appear in many different bigrams in any long paragraph.
FUNCTION_WORDS = (
    "a all and any are as at be by for from in is it of on or that the this to with"
)

_OOV_TOKEN = "xxx"


def build_templates() -> dict[str, tuple[str, ...]]:
    """Return the templates for each licence family. A notice must contain one of them."""
    return {
        family: LICENSE_NAMES.get(family, ()) + LICENSE_PASSAGES.get(family, ())
        for family in LICENSE_NAMES | LICENSE_PASSAGES
    }


def generate_training_paragraphs(variants: int, seed: int) -> Iterator[tuple[str, str]]:
    """Yield (label, paragraph) pairs: each notice, its noisy variants and negative examples."""
    rng = random.Random(seed)
    names = LICENSE_NAMES | {UNKNOWN: UNKNOWN_LICENSE_NAMES}
    notices = [
        (label, fmt, name)
        for label in names
        for name in names[label]
        for fmt in NOTICE_FORMATS
    ]
    notices += [
        (label, "{}", text)
        for label in LICENSE_PASSAGES
        for text in LICENSE_PASSAGES[label]
    ] * len(NOTICE_FORMATS)
    prose_words = " ".join(NON_LICENSE_TEXTS).split()
    notice_words = sorted(
        {word for _, fmt, name in notices for word in fmt.format(name).split()}
    )
    # Licence name tokens such as "mit", "by" and "sa" are also common words in some languages.
    short_words = sorted(
        set(re.findall(r"\b\w{1,4}\b", " ".join(notice_words).lower()))
    )

    def sample_filler(words: list[str], max_words: int) -> str:
        return f" {_OOV_TOKEN} ".join(rng.choices(words, k=rng.randint(0, max_words)))

    for label, fmt, name in notices:
        yield label, fmt.format(name)
        for _ in range(variants):
            masked_words = (
                w if w == "{}" or rng.random() > 0.05 else _OOV_TOKEN
                for w in fmt.split()
            )
            notice = " ".join(masked_words).format(
                name.replace("4.0", rng.choice(CC_VERSIONS))
            )
            yield label, f"{sample_filler(prose_words, 10)} {notice} {sample_filler(prose_words, 10)}"
        yield NONE, f"{sample_filler(prose_words, 40)} {_OOV_TOKEN} {sample_filler(notice_words, 4)}"
        yield NONE, " ".join(rng.choices(NON_LICENSE_TEXTS, k=rng.randint(1, 3)))
        yield NONE, sample_filler(notice_words, 3)
        yield NONE, sample_filler(short_words, 25)
        yield NONE, " ".join(rng.choices(FUNCTION_WORDS.split(), k=rng.randint(5, 150)))
