"""Templates for common licenses: full texts, header notices and short license statements."""

import re
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, regexp_replace, struct

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

_GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the {name} as published by the Free Software Foundation, either version {version} of the "
    "License, or (at your option) any later version. This program is distributed in the hope that "
    "it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
    "MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details."
)
_BSD_TERMS = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: Redistributions of source code must "
    "retain the above copyright notice, this list of conditions and the following disclaimer. "
    "Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution. {third_clause} THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND "
    "CONTRIBUTORS AS IS AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE "
    "IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN "
    "NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, "
    "INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, "
    "PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS "
    "INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT "
    "LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF "
    "THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)

# The publisher's standard file header for each license, or the full text of a short license.
NOTICES = {
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to "
        'in writing, software distributed under the License is distributed on an "AS IS" BASIS, '
        "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License "
        "for the specific language governing permissions and limitations under the License."
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions: "
        "The above copyright notice and this permission notice shall be included in all copies or "
        'substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY '
        "OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF "
        "MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL "
        "THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, "
        "WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN "
        "CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."
    ),
    "BSD-2-Clause": _BSD_TERMS.format(third_clause=""),
    "BSD-3-Clause": _BSD_TERMS.format(
        third_clause="Neither the name of the copyright holder nor the names of its contributors "
        "may be used to endorse or promote products derived from this software without specific "
        "prior written permission."
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        'permission notice appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR '
        "DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF "
        "MERCHANTABILITY AND FITNESS."
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one at "
        "https://mozilla.org/MPL/2.0/."
    ),
    "GPL-2.0": _GNU_NOTICE.format(name="GNU General Public License", version=2),
    "GPL-3.0": _GNU_NOTICE.format(name="GNU General Public License", version=3),
    "LGPL-2.1": _GNU_NOTICE.format(
        name="GNU Lesser General Public License", version=2.1
    ),
    "LGPL-3.0": _GNU_NOTICE.format(name="GNU Lesser General Public License", version=3),
    "AGPL-3.0": _GNU_NOTICE.format(name="GNU Affero General Public License", version=3),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    ALL_RIGHTS_RESERVED: "All rights reserved.",
}

# Full license names, keyed by SPDX identifier.
LICENSE_NAMES = {
    "Apache-2.0": "Apache License, Version 2.0",
    "MIT": "MIT License",
    "BSD-2-Clause": "BSD 2-Clause License",
    "BSD-3-Clause": "BSD 3-Clause License",
    "ISC": "ISC License",
    "MPL-2.0": "Mozilla Public License, Version 2.0",
    "GPL-2.0": "GNU General Public License, version 2",
    "GPL-3.0": "GNU General Public License, version 3",
    "LGPL-2.1": "GNU Lesser General Public License, version 2.1",
    "LGPL-3.0": "GNU Lesser General Public License, version 3",
    "AGPL-3.0": "GNU Affero General Public License, version 3",
    "Unlicense": "Unlicense",
    "CC0-1.0": "Creative Commons CC0 1.0 Universal Public Domain Dedication",
    "CC-BY-4.0": "Creative Commons Attribution 4.0 International License",
    "CC-BY-SA-4.0": "Creative Commons Attribution-ShareAlike 4.0 International License",
    "CC-BY-NC-4.0": "Creative Commons Attribution-NonCommercial 4.0 International License",
    "CC-BY-ND-4.0": "Creative Commons Attribution-NoDerivatives 4.0 International License",
}


def load_full_texts() -> dict[str, str]:
    """Load the full license texts bundled with the package, keyed by SPDX identifier."""
    files = (resources.files(__package__) / "license_texts").iterdir()
    return {
        file.name.removesuffix(".txt"): file.read_text(encoding="utf-8")
        for file in files
    }


def standard_templates(spark: SparkSession) -> DataFrame:
    """Return the built-in templates as ``license`` and ``text`` rows.

    Includes full texts, notices, and short statements citing a license by name or SPDX identifier.
    """
    texts = load_full_texts()
    templates = [*NOTICES.items(), *texts.items()]
    # Avoid false GPL matches: the LGPL often has the GPL appended, and the AGPL is nearly identical.
    templates.append(("LGPL-3.0", texts["LGPL-3.0"] + texts["GPL-3.0"]))
    templates.append(
        ("AGPL-3.0", re.sub(r"(?i)(?=General\s+Public)", "Affero ", texts["GPL-3.0"]))
    )
    for spdx_id, name in LICENSE_NAMES.items():
        statements = [f"Licensed under the {name}", f"Licensed under {spdx_id}"]
        statements.append(f"SPDX-License-Identifier: {spdx_id}")
        templates += [(spdx_id, text) for text in statements]
    rows = [
        struct(lit(spdx_id).alias("license"), lit(text).alias("text"))
        for spdx_id, text in templates
    ]
    return spark.range(0, 1, 1, 1).select(inline(array(*rows)))


def read_templates(spark: SparkSession, directory: str) -> DataFrame:
    """Read templates from a directory of ``<license>.txt`` files, as in the SPDX license list."""
    files = spark.read.text(directory, wholetext=True, pathGlobFilter="*.txt")
    license_id = regexp_replace("_metadata.file_name", r"\.txt$", "")
    return files.select(license_id.alias("license"), col("value").alias("text"))
