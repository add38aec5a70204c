"""Texts that licenses ask to be placed in a work, by SPDX identifier, and usual one-line notices.

Words in square brackets tell a license from its neighbours: its name, variant and version.
"""

NOTICES = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "BSD-2-Clause": """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the
above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
materials provided with the distribution.""",
    "Apache-2.0": """Licensed under the [Apache License, Version 2.0] (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the [Mozilla Public License, v. 2.0]. If a copy of the
MPL was not distributed with this file, You can obtain one at""",
    "Unlicense": """This is free and [unencumbered] software released into the public domain. Anyone is free to copy,
modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary,
for any purpose, commercial or non-commercial, and by any means.""",
    "MIT notice": "Released under the [MIT License].",
    "BSD notice": "Released under the [BSD License].",
    "BSD-2-Clause notice": "Released under the [BSD 2-Clause License].",
    "BSD-3-Clause notice": "Released under the [BSD 3-Clause License].",
    "ISC notice": "Released under the [ISC License].",
    "Unlicense notice": "Released under the [Unlicense].",
    "Apache-2.0 notice": "Licensed under the [Apache License, Version 2.0].",
    "MPL-2.0 notice": "Licensed under the [Mozilla Public License, Version 2.0].",
}

_NO_ENDORSEMENT = """ Neither the name of the copyright holder nor the names of its contributors may be used to [endorse or
promote products] derived from this software without specific prior written permission."""
NOTICES["BSD-3-Clause"] = NOTICES["BSD-2-Clause"] + " 3." + _NO_ENDORSEMENT
NOTICES["BSD-4-Clause"] = NOTICES["BSD-2-Clause"] + """ 3. All [advertising materials] mentioning features or use of this
software must display the following acknowledgement: This product includes software developed by the organization. 4.
""" + _NO_ENDORSEMENT

for _id, _name, _version in [("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"), ("LGPL-2.0", "Library General", "2"),
                             ("LGPL-2.1", "Lesser General", "2.1"), ("LGPL-3.0", "Lesser General", "3"),
                             ("AGPL-3.0", "Affero General", "3")]:
    _terms = f"""This program is free software: you can redistribute it and/or modify it under the terms of the
[GNU {_name} Public License] as published by the Free """
    NOTICES[f"{_id}-or-later"] = _terms + f"""Software Foundation, either [version {_version}] of the License, or (at your
option) [any later version]."""
    NOTICES[f"{_id}-only"] = _terms + f"[Software Foundation, version {_version}]."
    NOTICES[f"{_id} notice"] = f"This work is licensed under the [GNU {_name} Public License, version {_version}]."

for _id, _name in [("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
                   ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                   ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")]:
    for _version in ("3.0", "4.0"):
        NOTICES[f"CC-{_id}-{_version} notice"] = f"Licensed under [CC {_id} {_version}]."
        NOTICES[f"CC-{_id}-{_version}"] = f"""This work is licensed under a [Creative Commons {_name} {_version}]
International License."""
