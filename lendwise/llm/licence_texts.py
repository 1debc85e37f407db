"""Public licence texts, a paragraph each, and the short notices of licences that files only refer to."""

#: Label, text, and the phrase of the text that must stand unchanged.
PASSAGES = [
    ("mit", "Released under the MIT License", "under the MIT License"),
    ("mit", "Licensed under the MIT License", "under the MIT License"),
    ("mit", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so, subject to the following
        conditions:""", "free of charge, to any person obtaining a copy of this software"),
    ("mit", """The above copyright notice and this permission notice shall be included in all copies or substantial
        portions of the Software.""", "this permission notice shall be included"),
    ("mit", """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
        LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT
        SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION
        OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER
        DEALINGS IN THE SOFTWARE.""", "authors or copyright holders be liable for any claim"),
    ("bsd", """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met:""", "redistribution and use in source and binary forms"),
    ("bsd", """Redistributions of source code must retain the above copyright notice, this list of conditions and the
        following disclaimer.""", "redistributions of source code must retain"),
    ("bsd", """Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
        following disclaimer in the documentation and/or other materials provided with the distribution.""",
     "redistributions in binary form must reproduce"),
    ("bsd", """Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
        promote products derived from this software without specific prior written permission.""",
     "may be used to endorse or promote products"),
    ("bsd", """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
        WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR
        PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT,
        INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE
        GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
        LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY
        OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.""",
     "procurement of substitute goods or services"),
    ("isc", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
     "distribute this software for any purpose with or without fee"),
    ("isc", """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
        INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY
        SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
        PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION
        WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.""", "the author disclaims all warranties with regard to this software"),
    ("zlib", """This software is provided 'as-is', without any express or implied warranty. In no event will the authors
        be held liable for any damages arising from the use of this software.""", "authors be held liable for any damages"),
    ("zlib", """Permission is granted to anyone to use this software for any purpose, including commercial applications,
        and to alter it and redistribute it freely, subject to the following restrictions:""",
     "alter it and redistribute it freely"),
    ("zlib", """The origin of this software must not be misrepresented; you must not claim that you wrote the original
        software. If you use this software in a product, an acknowledgment in the product documentation would be
        appreciated but is not required.""", "the origin of this software must not be misrepresented"),
    ("zlib", """Altered source versions must be plainly marked as such, and must not be misrepresented as being the
        original software.""", "altered source versions must be plainly marked"),
    ("public-domain", "This is free and unencumbered software released into the public domain.", "free and unencumbered software"),
    ("public-domain", """Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either
        in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means.""",
     "in source code form or as a compiled binary"),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0", "Apache License"),
    ("apache-2.0", "you may not use this file except in compliance with the License", "except in compliance with the License"),
    ("apache-2.0", """Unless required by applicable law or agreed to in writing, software distributed under the License is
        distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.""",
     "unless required by applicable law or agreed to in writing"),
    ("gpl", "licensed under the GNU General Public License, version", "GNU General Public License"),
    ("gpl", """you can redistribute it and/or modify it under the terms of the GNU General Public License as published by
        the Free Software Foundation""", "GNU General Public License"),
    ("lgpl", """you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as
        published by the Free Software Foundation""", "GNU Lesser General Public License"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "Mozilla Public License"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution", "Creative Commons Attribution"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0", "CC BY-NC"),
]
