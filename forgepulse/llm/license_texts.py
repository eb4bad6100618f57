"""How licences are named and granted in texts: the examples the scanner learns from."""

from __future__ import annotations

import random

# Names of each licence family, as notices write them.
NAMES = {
    "MIT": ["MIT License", "the MIT License", "the MIT license", "MIT", "the terms of the MIT license", "SPDX MIT"],
    "Apache-2.0": ["the Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0", "the Apache-2.0 license",
                   "the Apache Software License version 2.0"],
    "GPL": ["the GNU General Public License, version 3", "the GNU General Public License version 2", "GNU GPL v3",
            "GPL-3.0", "GPLv2", "the GPL", "the GNU General Public License as published by the Free Software Foundation"],
    "LGPL": ["the GNU Lesser General Public License, version 3", "LGPL-2.1", "the GNU LGPL", "LGPLv3"],
    "AGPL": ["the GNU Affero General Public License, version 3", "AGPL-3.0", "the GNU AGPL", "AGPLv3"],
    "BSD": ["the BSD 3-Clause License", "the 2-clause BSD license", "a BSD-style license", "BSD-3-Clause", "the BSD License"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0", "MPL 2.0", "the MPL-2.0 license", "Mozilla Public License 2.0"],
    "CC-BY": ["CC BY 4.0", "a Creative Commons Attribution 4.0 International License", "CC-BY-4.0",
              "the Creative Commons Attribution License"],
    "CC-BY-SA": ["CC BY-SA 4.0", "a Creative Commons Attribution-ShareAlike 4.0 License", "CC-BY-SA-3.0"],
    "CC-BY-NC": ["CC BY-NC 4.0", "a Creative Commons Attribution-NonCommercial 4.0 License", "CC-BY-NC-4.0", "CC BY-NC 3.0"],
    "CC0": ["CC0 1.0", "CC0", "the Creative Commons Zero waiver", "the public domain dedication CC0 1.0 Universal"],
}

GRANTS = ["Released under {}.", "Licensed under {}.", "This work is licensed under {}.", "Distributed under {}.",
          "This project is licensed under {}.", "This program is free software under {}.", "License: {}",
          "The source code is available under {}.", "Published under {}.", "SPDX-License-Identifier: {}",
          "You may use this file under {}.", "This document is made available under {}."]

# Sentences from the licence texts themselves.
CLAUSES = {
    "MIT": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction."],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met."],
    "Apache-2.0": ["You may not use this file except in compliance with the License. You may obtain a copy of the "
                   "License at http://www.apache.org/licenses/LICENSE-2.0"],
    "GPL": ["You can redistribute it and/or modify it under the terms of the GNU General Public License as published "
            "by the Free Software Foundation."],
    "All rights reserved": ["All rights reserved.", "Copyright. All rights reserved.",
                            "All rights reserved. No part of this text may be reproduced without permission."],
}

# Paragraphs with the same words that grant nothing.
OTHERS = ["She renewed her driving license under the old rules.", "The work was released under pressure.",
          "The public library was founded in 1920.", "He studied at MIT in Boston.", "Apache helicopters were seen.",
          "The software version 2.0 is available.", "Rights of workers are reserved for another chapter.",
          "A general license to trade was granted by the king.", "The mozilla browser is published for free.",
          "The council reserved all seats.", "Creative people share common interests.", "A fishing license costs 20.",
          "This document describes the terms of the project.", "The permission was hereby denied.",
          "This program is about the general public.", "Licensed doctors work under a national board."]

SYLLABLES = ["ba", "de", "li", "mo", "the", "ra", "se", "ti", "of", "za", "er", "in", "and", "on"]
UNKNOWN = "unknown"


def templates() -> dict[str, list[str]]:
    """Every known wording of each family's notice."""
    texts = {family: [grant.format(name) for grant in GRANTS for name in names] for family, names in NAMES.items()}
    for family, clauses in CLAUSES.items():
        texts.setdefault(family, []).extend(clauses)
    return texts


def examples(seed: int = 5) -> list[tuple[str, str]]:
    """Labelled paragraphs: notices, notices inside other words, and paragraphs without one."""
    rng = random.Random(seed)
    filler = lambda n: " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n)).capitalize()
    found = []
    for family, texts in templates().items():
        for text in texts * (1 if len(texts) > 9 else 12):
            found.append((text, family))
            found.append((f"{filler(rng.randint(1, 4))}. {text}", family))
    for _ in range(60):
        found += [(text, UNKNOWN) for text in OTHERS]
        found += [(filler(rng.randint(1, 40)) + ".", UNKNOWN) for _ in range(30)]
    rng.shuffle(found)
    return found
