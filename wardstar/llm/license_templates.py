"""Default templates for the license scanner."""

import json
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit


class Template(NamedTuple):
    """Text that identifies a license, and the minimum word-level similarity required to match."""

    label: str
    text: str
    min_similarity: float = 1.0


# Names of the three most common license families.
FAMILY_NAMES = (
    Template("mit", "mit license"),
    Template("apache", "apache license"),
    Template("gpl", "general public license"),
)

# Additional license names, abbreviations and SPDX identifiers.
OTHER_NAMES = (
    Template("agpl", "Affero General Public License"),
    Template("apache", "SPDX-License-Identifier: Apache-2.0"),
    Template("bsd", "BSD License"),
    Template("bsd", "BSD-2-Clause"),
    Template("bsd", "BSD-3-Clause"),
    Template("cc-by", "CC BY 4.0"),
    Template("cc-by", "Creative Commons Attribution 4.0"),
    Template("cc-by-nc", "CC BY-NC"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc0", "CC0 1.0"),
    Template("gpl", "SPDX-License-Identifier: GPL"),
    Template("isc", "ISC License"),
    Template("lgpl", "Lesser General Public License"),
    Template("mit", "SPDX-License-Identifier: MIT"),
    Template("mpl", "Mozilla Public License"),
)

# Official text of the standard grants and notices. Copies often contain minor edits.
NOTICES = (
    Template(
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at",
        0.8,
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        0.8,
    ),
    Template(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
        0.8,
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies",
        0.8,
    ),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
        0.8,
    ),
    Template(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one at",
        0.8,
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        0.8,
    ),
)

TEMPLATES = (*FAMILY_NAMES, *OTHER_NAMES, *NOTICES)


def create_templates_df(
    spark: SparkSession, templates: Iterable[Template] = TEMPLATES
) -> DataFrame:
    """Build the templates DataFrame from a single literal to avoid starting a Python worker."""
    templates_json = lit(json.dumps([template._asdict() for template in templates]))
    schema = "array<struct<label: string, text: string, min_similarity: double>>"
    return spark.range(0, 1, 1, 1).select(inline(from_json(templates_json, schema)))
