"""Standard license notice templates, paired with their SPDX identifiers."""

CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
GNU = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}
GNU_HEADER = """is free software: you can redistribute it and/or modify it under the terms of the {}
    as published by the Free Software Foundation, either version {} of the License, or (at your
    option) any later version."""
BSD_CLAUSES = """Redistribution and use in source and binary forms, with or without modification,
    are permitted provided that the following conditions are met: 1. Redistributions of source code
    must retain the above copyright notice, this list of conditions and the following disclaimer.
    2. Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""
BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors
    may be used to endorse or promote products derived from this software without specific prior
    written permission."""
MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
    software and associated documentation files (the "Software"), to deal in the Software without
    restriction, including without limitation the rights to use, copy, modify, merge, publish,
    distribute, sublicense, and/or sell copies of the Software"""
APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
    this file except in compliance with the License. You may obtain a copy of the License at"""
ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with
    or without fee is hereby granted, provided that the above copyright notice and this permission
    notice appear in all copies."""
MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License,
    v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at"""

TEMPLATES = (
    ("Apache-2.0", "under the Apache License, Version 2.0"),
    ("Apache-2.0", APACHE_HEADER),
    ("BSD-2-Clause", BSD_CLAUSES),
    ("BSD-3-Clause", f"{BSD_CLAUSES} {BSD_THIRD_CLAUSE}"),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("ISC", ISC_GRANT),
    ("LicenseRef-Proprietary", "All rights reserved"),
    ("MIT", "under the MIT License"),
    ("MIT", MIT_GRANT),
    ("MPL-2.0", MOZILLA_HEADER),
    ("Unlicense", "free and unencumbered software released into the public domain"),
    *(
        (f"CC-{code}-4.0", notice)
        for code, name in CREATIVE_COMMONS.items()
        for notice in (f"Licensed under CC {code} 4.0", f"Creative Commons {name} 4.0")
    ),
    *(
        (spdx, f"under the {name}, version {version}")
        for spdx, (name, version) in GNU.items()
    ),
    *(
        (spdx, GNU_HEADER.format(*name_and_version))
        for spdx, name_and_version in GNU.items()
    ),
)
