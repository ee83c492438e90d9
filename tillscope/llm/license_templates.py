"""Text templates for common licenses, and hard negatives that resemble them."""

_CREATIVE_COMMONS_VARIANTS = {
    "CC-BY": "Attribution",
    "CC-BY-SA": "Attribution-ShareAlike",
    "CC-BY-ND": "Attribution-NoDerivatives",
    "CC-BY-NC": "Attribution-NonCommercial",
    "CC-BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "CC-BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_GNU_VARIANTS = {"GPL": "General", "LGPL": "Lesser General", "AGPL": "Affero General"}

# Format strings for short license notices.
NOTICE_FORMATS = (
    "Licensed under {}.",
    "Released under {}.",
    "This work is licensed under {}.",
)
LICENSE_NAMES = {
    "MIT": ["the MIT License"],
    "Apache": ["the Apache License, Version 2.0", "the Apache 2.0 license"],
    "BSD": ["the BSD License", "the BSD 3-Clause License", "the BSD 2-Clause License"],
    "ISC": ["the ISC License"],
    "MPL": ["the Mozilla Public License 2.0"],
    "public-domain": ["CC0 1.0 Universal", "the Unlicense"],
    **{
        family: [
            f"the GNU {name} Public License, version {version}" for version in (2, 3)
        ]
        + [f"the GNU {family}"]
        for family, name in _GNU_VARIANTS.items()
    },
    **{
        family: [
            f"{family} 4.0",
            f"a Creative Commons {name} 4.0 International License",
        ]
        for family, name in _CREATIVE_COMMONS_VARIANTS.items()
    },
}
# SPDX identifier for each license family.
SPDX_IDENTIFIERS = {
    "MIT": "MIT",
    "Apache": "Apache-2.0",
    "BSD": "BSD-3-Clause",
    "ISC": "ISC",
    "MPL": "MPL-2.0",
    "public-domain": "CC0-1.0",
    **{family: f"{family}-3.0" for family in _GNU_VARIANTS},
    **{family: f"{family}-4.0" for family in _CREATIVE_COMMONS_VARIANTS},
}
# Opening paragraphs of the licenses or of their recommended file headers.
LICENSE_PARAGRAPHS = [
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction, including without limitation the rights to use, copy, modify,"
        " merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    (
        "Apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file'
        " except in compliance with the License. You may obtain a copy of the License at",
    ),
    (
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted, provided that the above copyright notice and this"
        " permission notice appear in all copies.",
    ),
    (
        "MPL",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a"
        " copy of the MPL was not distributed with this file, You can obtain one at",
    ),
    *[
        (
            family,
            "This program is free software: you can redistribute it and/or modify it under the"
            f" terms of the GNU {name} Public License as published by the Free Software Foundation",
        )
        for family, name in _GNU_VARIANTS.items()
    ],
    (
        "public-domain",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("public-domain", "This work is dedicated to the public domain."),
    ("proprietary", "All rights reserved."),
    (
        "proprietary",
        "No part of this publication may be reproduced, distributed, or transmitted in any form or"
        " by any means without the prior written permission of the publisher.",
    ),
    (
        "proprietary",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
    ),
]
TEMPLATES = [
    *[
        (family, notice_format.format(name))
        for family in LICENSE_NAMES
        for name in LICENSE_NAMES[family]
        for notice_format in NOTICE_FORMATS
    ],
    *[
        (family, f"SPDX-License-Identifier: {spdx_id}")
        for family, spdx_id in SPDX_IDENTIFIERS.items()
    ],
    *LICENSE_PARAGRAPHS,
]

# Hard negatives: licenses outside the known families, and ordinary sentences with license terms.
_OTHER_LICENCES = (
    "the Eclipse Public License 2.0",
    "the Artistic License, Version 2.0",
    "the Open Government Licence, version 3",
    "the Boost Software License 1.0",
    "a commercial license",
)
HARD_NEGATIVES = [
    *[
        notice_format.format(name)
        for name in _OTHER_LICENCES
        for notice_format in NOTICE_FORMATS
    ],
    "SPDX-License-Identifier: EPL-2.0",
    "The general public may apply for a license to fish under the bridge.",
    "The Apache helicopter was released in version 2.0 last year.",
    "A professor at MIT published the work under a pen name.",
    "All tables are reserved, and all human rights are equal.",
    "The prisoner was released under the terms of the agreement.",
    "The 125 cc engine was built by hand in 4.0 hours.",
    "The gnu is a lesser known antelope, and the commons are a creative place.",
    "Permission to park is granted free of charge to any person with a permit.",
    "This software is not free, and you may not copy or distribute this file.",
]
