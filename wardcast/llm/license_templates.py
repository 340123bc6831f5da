"""Built-in text templates for license detection."""

TEMPLATE_SCHEMA = "family string, license string, text string"

_GNU_HEADER = (
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by "
    "the Free Software Foundation, either version {} of the License, or (at your option) any later version."
)

_MIT_OPENING = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    'associated documentation files (the "Software"), to deal in the Software without restriction'
)
_MIT_GRANT = (
    f"{_MIT_OPENING}, including without limitation the rights to use, copy, modify, merge, publish, distribute, "
    "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so"
)
_MIT_CONDITION = (
    "subject to the following conditions: The above copyright notice and this permission notice shall be included "
    "in all copies or substantial portions of the Software."
)
_MIT_DISCLAIMER = (
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED '
    "TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL "
    "THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF "
    "CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER "
    "DEALINGS IN THE SOFTWARE."
)

_BSD_OPENING = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
    "that the following conditions are met"
)
_BSD_TWO_CLAUSES = (
    f"{_BSD_OPENING}: 1. Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright "
    "notice, this list of conditions and the following disclaimer in the documentation and/or other materials "
    "provided with the distribution."
)
_BSD_ADVERTISING = (
    "All advertising materials mentioning features or use of this software must display the following "
    "acknowledgement: This product includes software developed by the organization."
)
_BSD_ENDORSEMENT = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission."
)
_BSD_DISCLAIMER = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED '
    "WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A "
    "PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY "
    "DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, "
    "PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER "
    "CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR "
    "OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)

_ISC_OPENING = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
    "hereby granted"
)
_ISC_CONDITION = "provided that the above copyright notice and this permission notice appear in all copies."
_ISC_DISCLAIMER = (
    'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING '
    "ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, "
    "DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR "
    "PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION "
    "WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."
)

# Entries are (family, SPDX identifier if available, text). The text is a standard notice, the full license or its
# opening. Licenses in the same family have similar wording, so only the best match is reported.
LICENSE_TEMPLATES = (
    ("Proprietary", "All-Rights-Reserved", "All rights reserved."),
    ("MIT", "MIT", "under the MIT License"),
    ("MIT", "MIT", _MIT_OPENING),
    ("MIT", "MIT", f"{_MIT_GRANT}, {_MIT_CONDITION} {_MIT_DISCLAIMER}"),
    ("MIT", "MIT-0", f"{_MIT_GRANT}. {_MIT_DISCLAIMER}"),
    (
        "MIT",
        "JSON",
        f"{_MIT_GRANT}, {_MIT_CONDITION} The Software shall be used for Good, not Evil. {_MIT_DISCLAIMER}",
    ),
    ("Apache", "Apache-2.0", "under the Apache License, Version 2.0"),
    ("Apache", "Apache-2.0", "apache.org/licenses/LICENSE-2.0"),
    ("GNU", "GPL-2.0", "under the GNU General Public License, version 2"),
    ("GNU", "GPL-3.0", "under the GNU General Public License, version 3"),
    ("GNU", "GPL-2.0", _GNU_HEADER.format("General Public License", "2")),
    ("GNU", "GPL-3.0", _GNU_HEADER.format("General Public License", "3")),
    ("GNU", "LGPL-2.1", _GNU_HEADER.format("Lesser General Public License", "2.1")),
    ("GNU", "LGPL-3.0", _GNU_HEADER.format("Lesser General Public License", "3")),
    ("GNU", "AGPL-3.0", _GNU_HEADER.format("Affero General Public License", "3")),
    ("BSD", "BSD", _BSD_OPENING),
    ("BSD", "BSD-2-Clause", f"{_BSD_TWO_CLAUSES} {_BSD_DISCLAIMER}"),
    (
        "BSD",
        "BSD-3-Clause",
        f"{_BSD_TWO_CLAUSES} 3. {_BSD_ENDORSEMENT} {_BSD_DISCLAIMER}",
    ),
    (
        "BSD",
        "BSD-4-Clause",
        f"{_BSD_TWO_CLAUSES} 3. {_BSD_ADVERTISING} 4. {_BSD_ENDORSEMENT} {_BSD_DISCLAIMER}",
    ),
    ("ISC", "ISC", _ISC_OPENING),
    ("ISC", "ISC", f"{_ISC_OPENING}, {_ISC_CONDITION} {_ISC_DISCLAIMER}"),
    ("ISC", "0BSD", f"{_ISC_OPENING}. {_ISC_DISCLAIMER}"),
    ("MPL", "MPL-2.0", "subject to the terms of the Mozilla Public License, v. 2.0"),
    (
        "Unlicense",
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("CC", "CC0-1.0", "CC0 1.0 Universal"),
    ("CC", "CC-BY-4.0", "CC BY 4.0"),
    ("CC", "CC-BY-4.0", "Creative Commons Attribution 4.0"),
    ("CC", "CC-BY-SA-4.0", "CC BY-SA 4.0"),
    ("CC", "CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0"),
    ("CC", "CC-BY-ND-4.0", "CC BY-ND 4.0"),
    ("CC", "CC-BY-NC-4.0", "CC BY-NC 4.0"),
    ("CC", "CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0"),
    ("CC", "CC-BY-NC-SA-4.0", "CC BY-NC-SA 4.0"),
    ("CC", "CC-BY-NC-ND-4.0", "CC BY-NC-ND 4.0"),
)
