"""Templates for detecting common licenses, based on their standard notices and grant clauses."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """Reference ``text`` for a license. A match must contain all of the text's distinguishing ``key_words``."""

    license: str
    key_words: str
    text: str


_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
    that the following conditions are met: Redistributions of source code must retain the above copyright notice, this
    list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright
    notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""

_BSD_NO_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written permission."""

_SINGLE_LICENSES = [
    ("MIT", "MIT License", "under the MIT License"),
    (
        "MIT",
        "hereby sublicense furnished",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
        to permit persons to whom the Software is furnished to do so, subject to the following conditions""",
    ),
    ("Apache-2.0", "Apache 2.0", "Licensed under the Apache License, Version 2.0"),
    ("BSD-2-Clause", "binary disclaimer", _BSD_GRANT),
    ("BSD-3-Clause", "binary endorse", f"{_BSD_GRANT} {_BSD_NO_ENDORSEMENT}"),
    ("BSD-2-Clause", "BSD 2", "under the BSD 2-Clause License"),
    ("BSD-3-Clause", "BSD 3", "under the BSD 3-Clause License"),
    (
        "ISC",
        "hereby fee",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ),
    (
        "MPL-2.0",
        "Mozilla 2.0",
        "subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    (
        "Unlicense",
        "unencumbered",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("CC0-1.0", "CC0", "CC0 1.0"),
    ("All-Rights-Reserved", "reserved rights", "All rights reserved."),
]

_GNU_LICENSES = [
    ("GPL-2.0", "General", "2"),
    ("GPL-3.0", "General", "3"),
    ("LGPL-2.1", "Lesser General", "2.1"),
    ("LGPL-3.0", "Lesser General", "3"),
    ("AGPL-3.0", "Affero General", "3"),
]
_GNU_NOTICES = [
    "licensed under the GNU {name} Public License, version {version}",
    """you can redistribute it and/or modify it under the terms of the GNU {name} Public License as published by the
    Free Software Foundation, either version {version} of the License""",
]

_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

TEMPLATES = (
    *(LicenseTemplate(*entry) for entry in _SINGLE_LICENSES),
    *(
        LicenseTemplate(
            license_id,
            f"GNU {name} {version}",
            notice.format(name=name, version=version),
        )
        for license_id, name, version in _GNU_LICENSES
        for notice in _GNU_NOTICES
    ),
    *(
        LicenseTemplate(
            f"CC-{short_name}-4.0", f"{name} 4.0", f"licensed under {name} 4.0"
        )
        for short_name, full_name in _CREATIVE_COMMONS_TERMS.items()
        for name in (f"CC {short_name}", f"Creative Commons {full_name}")
    ),
)
