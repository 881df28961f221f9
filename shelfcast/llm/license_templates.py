"""Text templates used to train the license classifier."""

# Common short notices for each license family, plus a characteristic sentence from its published text.
TEMPLATES = {
    "AGPL": (
        "GNU Affero General Public License",
        "licensed under the AGPL",
        "SPDX-License-Identifier: AGPL",
        "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License",
    ),
    "Apache": (
        "Apache License, Version 2.0",
        "licensed under the Apache License",
        "under the Apache 2.0 license",
        "SPDX-License-Identifier: Apache",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    "BSD": (
        "BSD 2-Clause License",
        "BSD 3-Clause License",
        "under the BSD License",
        "governed by a BSD-style license",
        "SPDX-License-Identifier: BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
    ),
    "CC-BY": (
        "licensed under CC BY",
        "CC BY 4.0",
        "Creative Commons Attribution 4.0 International License",
        "Creative Commons Attribution License",
    ),
    "CC-BY-NC": (
        "licensed under CC BY-NC",
        "CC BY-NC 4.0",
        "CC BY-NC-SA",
        "CC BY-NC-ND",
        "Creative Commons Attribution-NonCommercial",
    ),
    "CC-BY-ND": (
        "licensed under CC BY-ND",
        "CC BY-ND 4.0",
        "Creative Commons Attribution-NoDerivatives",
    ),
    "CC-BY-SA": (
        "licensed under CC BY-SA",
        "CC BY-SA 4.0",
        "Creative Commons Attribution-ShareAlike",
    ),
    "EPL": ("Eclipse Public License", "SPDX-License-Identifier: EPL"),
    "GFDL": ("GNU Free Documentation License", "SPDX-License-Identifier: GFDL"),
    "GPL": (
        "GNU General Public License",
        "licensed under the GPL",
        "SPDX-License-Identifier: GPL",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License",
    ),
    "ISC": (
        "under the ISC License",
        "SPDX-License-Identifier: ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee",
    ),
    "LGPL": (
        "GNU Lesser General Public License",
        "licensed under the LGPL",
        "SPDX-License-Identifier: LGPL",
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License",
    ),
    "MIT": (
        "the MIT License",
        "under the MIT License",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ),
    "MPL": (
        "Mozilla Public License",
        "SPDX-License-Identifier: MPL",
        "If a copy of the MPL was not distributed with this file",
    ),
    "proprietary": (
        "All rights reserved",
        "proprietary and confidential",
        "Unauthorized copying of this file, via any medium, is strictly prohibited",
    ),
    "public-domain": (
        "CC0 1.0 Universal",
        "released into the public domain",
        "dedicated to the public domain",
        "This is free and unencumbered software",
    ),
}

# Phrases that can precede or follow a notice of any license family.
NOTICE_PREFIXES = (
    "This work is licensed under the",
    "This program is free software",
    "This project is released",
    "Distributed under the terms of",
    "The source code is available",
    "Copyright (c) 2020 the authors",
)
NOTICE_SUFFIXES = (
    "version 2",
    "version 3 or any later version",
    "4.0 International License",
    "see the LICENSE file",
)

# Sentences that share vocabulary with notices but do not grant a license.
HARD_NEGATIVES = (
    "They studied at MIT and hold a license to practise",
    "The Apache helicopter flew under the bridge",
    "The general public has all the rights",
    "All seats are reserved",
    "A driving license is required under the law",
    "The creative team met in the commons",
    "The GNU compiler was released in version 4.0",
    "The eclipse drew a large public",
    "The domain was released to the public",
    "Permission to park is granted free of charge",
)
