"""Digests of the whole texts of common licences, in the canonical form of ``punctual.llm.licences``.

A licence has several rows where its text is in use with and without a title, numbered clauses, an appendix or closing
notes, or with another address of its publisher.  The GNU licences' texts don't say whether later versions may be chosen,
so they count as that version only.  A change of the canonical form needs new digests.
"""

# SPDX identifier and SHA-256 digest.
WHOLE_TEXTS = (
    ("Apache-2.0", "048b342a86f23a88b9ff2fb4bf7305eb64129615f1a4aea6bf013e7a4f47d196"),
    ("Apache-2.0", "5bcc3eabcb671303161efa52d2032e518de1f6815d1e0361c4e146bf6350bc3f"),
    ("Apache-2.0", "6d88f64ff6b7d708fedafcf7a1b089ffb75d4c550dc3ef26b3af5608611756dd"),
    ("Apache-2.0", "9b0ecdc3d2dcf55438aade2334c6f75c1007bc0ddcdc93a0a1fa83b2bafaa83e"),
    ("Artistic-1.0-Perl", "748074a6b75acff75524019ae674bbe0673df584b124a5cd2b0db2ef4537f878"),
    ("BSD-2-Clause", "23d7258e25bd67982ccec4b5bfc05631a20f8ee5bd5fe7eb70694c100aae88d2"),
    ("BSD-2-Clause", "2745cc0a63b844cf79449cfeb9dbecb681f38d964a1341225821c2b2e836d0d0"),
    ("BSD-2-Clause", "33903615089fdb3ab02696d1bd92eb9580c2c7a0e0c8714aa95b0dfc1dcdb89c"),
    ("BSD-2-Clause", "39a218d326b053017477f11ba35cee9d26fdac59f5656824e14e35aad6ac5ace"),
    ("BSD-2-Clause", "447686a56472ea2e9713ca89034ee666e6646bd1a33eba38690cb875708663e2"),
    ("BSD-2-Clause", "986c3c3199a93b916c8f2e0aeed57819bcbdcb2cd9d99902dcc9d74b53f93a74"),
    ("BSD-2-Clause", "a56fee4b2f66331ed54da4950ef9c9391453fd1490b4d8ea202bc29683bcbd30"),
    ("BSD-2-Clause", "b02d799e391838a73a0ccc75692ba88eafccab18abbd5f907e855d22048655d4"),
    ("BSD-2-Clause", "b265945940ccdc41492a8c56728fe75bfaf767b67d176e33b2649c7dcf426893"),
    ("BSD-2-Clause", "bc1e385eb5d19c6613b84fb0a516cbaef80caefb192cf62a0c520c07f0fcab07"),
    ("BSD-2-Clause", "dfb735646da984cb814b2aab18aef097d6e575950073bd82353f618e44014642"),
    ("BSD-2-Clause", "e74f02edf06350e22d771b60d0580c53e28783fd12eda06abd03dab1348bc9d9"),
    ("BSD-2-Clause", "e90608a663ae638023eb95a6ae359f7b6b865e6237fa832c48500c4e1af035b9"),
    ("BSD-2-Clause", "f9c0de945db946a0b06e8587a80b1b35b3f3e48a0f63cb64860eb4e433d32c7b"),
    ("BSD-3-Clause", "0a693a9b0f9f456ac1a8ead8338f14410fa65b203bbad63be901a84d32b36eaf"),
    ("BSD-3-Clause", "10c89c9e62f2b6c947ea137f0e621f0a633a2b97ff8969d9287edd3355157916"),
    ("BSD-3-Clause", "1de857b024170679904cc5312e3c0ba9745a155d5302a47b7affb0d2913c9dea"),
    ("BSD-3-Clause", "1df9653bc861bd2d04debc888c7520b12f8069da758fe64b63338ed87412a59f"),
    ("BSD-3-Clause", "214aa9c28152d6d77e6bebfb4a7511e677f65fdaf94b0fe9c0bb580e0eaf8997"),
    ("BSD-3-Clause", "21ce5e311a0ef74591e636cf6d0a236029bcaa0ee86324ac68d5748657aa8651"),
    ("BSD-3-Clause", "26ceb0a978fd83d209cd22081d8636f2b41a1635ce06d61210c1380663ab7eca"),
    ("BSD-3-Clause", "2862502b8c0b9e2898bddc193550da25efbe12dcc633cf5c250c8acd75d2fcfc"),
    ("BSD-3-Clause", "288b16dd057d359a81060ebda0feda90773042673f2755ed83de86dba322bba8"),
    ("BSD-3-Clause", "297344a620b55d1acc68e28aa9c43a98db5d5efcd0c2c49688fdbd8d1cda8fb0"),
    ("BSD-3-Clause", "326c317935b3409d9750fd4ad5326ce15c9b75d313b4baf2cb9ff54accf8d903"),
    ("BSD-3-Clause", "36320377bc712df0228f7cd02a978b1639d095cf14c52e5a4eba4e1b3f56ca0c"),
    ("BSD-3-Clause", "371bc26c0671712ea9d14b25f4a6b6b394ae2e368ea354d2eb9c54b5f62d44d5"),
    ("BSD-3-Clause", "4317258576f7e0b439c9f302a40656ca5c4771a81a49e204b65571888e7675f3"),
    ("BSD-3-Clause", "439b47ad2badc685d1f839d73c108dd2fc0f485a8fa1d8f722dc90570de9a0a9"),
    ("BSD-3-Clause", "44d5f2122976da667c376147638bbb5901091365c00f6f5710982f5b3f67d59c"),
    ("BSD-3-Clause", "4898509c3929c3aa032c13508986410d68ff1db07ca435c3de97b8ec26266df8"),
    ("BSD-3-Clause", "493007603f0253126a011d6ffcc8904a4ad632111f51506fe9dcd54ec01b1bb1"),
    ("BSD-3-Clause", "496a88fb77f7cf55994de8bd2b87ac0e9302e2dc1b11f567dd0447f8f0648ab1"),
    ("BSD-3-Clause", "4dca118fcf8557d8ebe826c91520df502fdc017fec0fed23de1a09626fe8b164"),
    ("BSD-3-Clause", "5112931d0912b35d46ee49f15e1854f6f26db48b1683933184025de1c54052c9"),
    ("BSD-3-Clause", "53075742228962c7ea381b8242c64602fa32e7b8f52facb6d13ee4f9c596ddfa"),
    ("BSD-3-Clause", "53e95d5835346bceee7bc9b20385717680c4c3ec312eb7e5784ea7303bff63ed"),
    ("BSD-3-Clause", "55f86b555a628a29b6625f8951850429f117f7483c94eb44deef54ea9d5add2b"),
    ("BSD-3-Clause", "5a4a8574c9001b24cbf954f8ff152e19d697fe266309343060d8badd306361a7"),
    ("BSD-3-Clause", "5a6e7ec0b1ac1e224277a8a6d5cd7691ea38298b0308b87a7a2e539d020ed1e0"),
    ("BSD-3-Clause", "656d8a9660ef71201ee84e0ecda348f144199677ffa1d99a23b0eeaf4883baba"),
    ("BSD-3-Clause", "681d21e9eb94143c16a355a1719d0195625225ac368298353ef1dcc30e6cdd9f"),
    ("BSD-3-Clause", "69083549410d2f63af7724cabe9383c3da756a9875b71a13bdf06f218d41d7cc"),
    ("BSD-3-Clause", "6a794051fca3bb53638164340f6c2263e652d548fea0d01b009536b223272ba1"),
    ("BSD-3-Clause", "6b447d18d19d7da8f98936feff9dc12a238d4fb355080af57e56d70f31155dcb"),
    ("BSD-3-Clause", "6f922c6cb2a22faa1c3d9be59103bf5dc2942321f1c76cc3b6f0772aa184826c"),
    ("BSD-3-Clause", "70f92f35862f27c95a390cf57675d409d26cad237a81d89d1e4fd53bb8588730"),
    ("BSD-3-Clause", "73a15ef51d0f74bce7fc4d1287b8d8a639c37581de7f63863957aea115dca7da"),
    ("BSD-3-Clause", "7635b8b4320eecdaa76761876228f8e02bb77069a2fa2ecb9d632d774675c215"),
    ("BSD-3-Clause", "7668aff13b074ee8ff72fe4d1e7a5866b755b8fc00cd0239e4e80aec12f32127"),
    ("BSD-3-Clause", "7bf5713ca296b08ea88a5ab4dc815cb078bc97d56fec2034952bc7d8ba65b4dd"),
    ("BSD-3-Clause", "82e74b31886dad9cbdb6f57669b85106bf87218c77b53f2aeec5da19bd9ce067"),
    ("BSD-3-Clause", "85a253fdca75357d8f16143d242204d0c291650df54bf470a94c229f0d848c65"),
    ("BSD-3-Clause", "88795ac0b1bec6e0a46e3de7dd4549c44e46b8c1ec87c57fe3d0b8d26846953d"),
    ("BSD-3-Clause", "8c43033e30638dbf655a64e3b9cb5ad496739e3265cd1173bf9de626f4c07b0d"),
    ("BSD-3-Clause", "8e06f3eb8c471515579052a428e5ab2d0777573b150dcfaf3c8b86b61989c907"),
    ("BSD-3-Clause", "912a9ee21e203f7f4fadb3c13100e62bfed142edd4b67fa4672c4d62df0ffa5b"),
    ("BSD-3-Clause", "9a555874297cc48b4c505e59638326e6e9341fb0af3c199af45433b2f33717f0"),
    ("BSD-3-Clause", "9ac2a8d687f8f027199caeb75375c6df77a9682afac572cb60e9731941c458f2"),
    ("BSD-3-Clause", "9b83d3dee0616d07b82a272dd9bf5134a9f402b750f5ee6188458073b0a32ff2"),
    ("BSD-3-Clause", "9d35da508bc9f8b6c079a39f033dc94a53c80ef10a0e9499c6cbf55882ee5d3d"),
    ("BSD-3-Clause", "a06df82de55c78a283b2dd81105c51f24a3899ddd8e49a08a15b8e55885a36b2"),
    ("BSD-3-Clause", "a14a2f9c34cdf89b7a54ad8a079178aae9a317447ea94fb94a41f6b9a421bc79"),
    ("BSD-3-Clause", "a5a573db8b91209439e7e29d667630fcd8f9ad52e07b4125cbe5f995281ee214"),
    ("BSD-3-Clause", "afc81ee99a150bf9ad976d1b4b3bae3ec8fb30e82c7f9ec18d0048b070d2ebc8"),
    ("BSD-3-Clause", "ba78ed9fd03730d71d3a6bd2fce9fa8318dccdd2bcef97294525377acef720ba"),
    ("BSD-3-Clause", "bb9673c5222873ae20b44ed8adee0126945a8168f2e943b5cf751ffd142f5f76"),
    ("BSD-3-Clause", "bf29a39d9d83a77a7438e9e73578ec38fa6a7e3d24b344dc10a3c55a901d0117"),
    ("BSD-3-Clause", "c20bd9e9a48d3165b5e500f6c32225194e99d15723430c8466d4b6390aeb0488"),
    ("BSD-3-Clause", "cc65957a28f15bbcef5b0c23770aae3bd8462cb25904250f77a812ab3b2efe15"),
    ("BSD-3-Clause", "ceb36b0173297578925e297a5e163a7f0f988327f28c8eb9654153d4354b2598"),
    ("BSD-3-Clause", "d1ecc0a46c23dad7f9e13b19b877e5be7ec9d2b9bb05a2dfde2e47be83438590"),
    ("BSD-3-Clause", "d82109ca031904db888330a0ab8c8987685e71f8dbff7393792df6d32b4ae712"),
    ("BSD-3-Clause", "db7eb212132cf8b09c0ac1aebfd4d908745eceb2821e2b49f5e3ce424d3c9293"),
    ("BSD-3-Clause", "e3eadb8e405347710f365457977a3886caf1bd44db411f2e7660e4e89ea0e533"),
    ("BSD-3-Clause", "e60143686f94bbff438ca8d1ec28b93f48dab068c458d943110c425586e89f38"),
    ("BSD-3-Clause", "e612af111b0f62aac3e107973cd804ade8a118ba3c7034d6824ebdce9852ba2e"),
    ("BSD-3-Clause", "e911b250d03141e6fbfc0564bd0ffaa641b36d0def8ae80127c21add98da2f5d"),
    ("BSD-3-Clause", "ea9d11ca91c3f81f9f9237acc2a17ea19f5862d64a186d5242f9ddbc343f995d"),
    ("BSD-3-Clause", "ebdea9b587b934d0ec46f02c5f7088f957b8c701b754cccae6e7a985f1e65819"),
    ("BSD-3-Clause", "ef8ac24af610d366eb6782dc350def12860ed20c0ccb8441d3fd0d3899373ed7"),
    ("BSD-3-Clause", "f28e42ea17d70953a08a344318d3ab00ac73bc9abbf860183a9b39bc7f29e420"),
    ("BSD-3-Clause", "f572d6b0df10a4e0c3e1bd6b50d24fc9beedf9cc09de6a67dfb7b3d13d0a85be"),
    ("BSD-3-Clause", "f94931e221f919e6cec5ca99e0ea7da1912b2c7d805cdaee8baf508c248bc1af"),
    ("BSD-3-Clause", "fcb1a0c380058f809b25ca0554186822cecbeb28b5371f0da772f68c251ff826"),
    ("BSL-1.0", "0faa896105b662a7ac39583e0a7dce4f120b03c346e1cd15f2e32c816f73f814"),
    ("CC-BY-4.0", "2db062dd40e7bec05f856fa75834d18d15b06014d537775860dd1f054a5f0389"),
    ("CC-BY-4.0", "5f58202644df85e573368a98c4f6d4bc50c812b7ce5c64377017994e2fe2f4b2"),
    ("CC-BY-4.0", "e73b14644bff17658d10b651b24b4e872f63d7513c447933fad53666a196df8e"),
    ("CC-BY-4.0", "fd109db556ed9354cc7d7acf7058f89ad14cea02c5be08b0e9e03371691fd05e"),
    ("CC-BY-SA-4.0", "11f8b05c4303220f39ca345494ea2b56c74c2c2f0b7e14f25b59acf50ab6c065"),
    ("CC-BY-SA-4.0", "57b53c03840dc7d69ada5df63377ccbb389316fb2bbea2533fdfb9f8eadc6841"),
    ("CC-BY-SA-4.0", "a0995214e45b9f139b0da156dca223315a00fc531e286bc3792da7d5780d0a12"),
    ("CC-BY-SA-4.0", "d7d3505b9a4929f8a4ca03e0a63f498efa5a0af33496f0dcf99415f39fd487ee"),
    ("CC0-1.0", "92f195ae84ff559b03177551e6c1166f57d3cc30f5a7d806b4039e24906bd8de"),
    ("GFDL-1.2-only", "1dd1a849fa2dc97e0f44bcd0633120fb93af5b40e715825dfcc41c3c488b9ec7"),
    ("GFDL-1.3-only", "59d18c28b49ccfdb57e002a4c4f6b9692fe1f4a4a353e5e9e59f1936e217b07e"),
    ("GPL-1.0-only", "77279342165b573b88e33c285afa6c5a9353832e02cef86e0431b859d913afe2"),
    ("GPL-1.0-only", "b4583e68db0c858fa1b9028c689e3bddd78f836f274e963327fa158ec729531d"),
    ("GPL-1.0-only", "b8654b5365d49ffaa8bd53adee4391be17841d7c76fa3aa936f816d7d2b407c1"),
    ("GPL-1.0-only", "ed08c745e68ab20317aadafe6dce02ebd0c3144aae6150bedcbf106f5400b9f7"),
    ("GPL-2.0-only", "0b691e039493c0008a87197e62cc3df2f38e0d1c3f61e5e84e77ba0a0147529b"),
    ("GPL-2.0-only", "0c167d48555da84198a18a2af881b0c5d0e438b0e289c96d4067931120c54da9"),
    ("GPL-2.0-only", "5590d498be943e05738ec8a1808ffaad6ce3427c386a3861facba313c14ff7c6"),
    ("GPL-2.0-only", "683ea088c75d791836b7da669acf2b75ceb1ac4ba44d31371b3ff043cc60538b"),
    ("GPL-2.0-only", "7a03e780643eb4521eab7bda0495e9351f13bed3985a6dd24cd575863f12ad8d"),
    ("GPL-2.0-only", "89ed6713857a956af0379ef3b092881515962b41ef50e92920d372746718e7fe"),
    ("GPL-2.0-only", "8ceef37851021afc07e4d5138e4c1c58b285e876796ca1a6cfa5eaa9ffaea599"),
    ("GPL-2.0-only", "a155235660282ae7cde81f34aea52e8eb55f1a0c9d4dc6911e3ab51d4905cbf4"),
    ("GPL-2.0-only", "c515d374612e244f9be2ed0f8f246e5b5a4263c22db143008cfc0e83dbd13fc2"),
    ("GPL-2.0-only", "d199de4d8d1b46467a5fe8497e735a2d031b726d2c4a36e89752fce789c4d66a"),
    ("GPL-3.0-only", "70a7f892796b766810124f99b7b7cc7cbfa5b4691c02d3c9a7100ba9e8e00aa9"),
    ("GPL-3.0-only", "ce77d4968d7c0cec7a68e74521c6f04d5a1a207930ddb00fb57be9f04a2959e9"),
    ("GPL-3.0-only", "df8f096ecc136b5b464ab91e17f7422412ba038ce0ead5f71e02579148a48284"),
    ("GPL-3.0-only", "f919d3c72c34d1d2f33b4e7f73b45a786ccc8090e7f4e4593e8f23654c87abb2"),
    ("LGPL-2.0-only", "105b88babd43103e764d020c4c95205a1ba565b88d231464032494bcb1c41e73"),
    ("LGPL-2.0-only", "24dfe7e1f14b903e7a38f18a981d310fc9ab10f45ff7f3cec03221c61c8982a6"),
    ("LGPL-2.0-only", "5cf9dacb9e2f3737e3ab0b3f815549f8356d8e8112629d2fc698d80373b35efb"),
    ("LGPL-2.0-only", "848901d151549ab79d85f45d1bb19bad34490ca27e5725b93d532e7236a29ccd"),
    ("LGPL-2.0-only", "ed79a180779d246db2cb3d0178e856c20e445943c929c780101ea7a966b9ff43"),
    ("LGPL-2.0-only", "f1f00c719b70f322454e249f66f757d50edc6aa692a8ed9f2b9dddfc7fc0aaad"),
    ("LGPL-2.0-only", "f917eb230a461b72c0d7845f5737ef74651abb0524547082a9645bc154d5ecd4"),
    ("LGPL-2.1-only", "06f44ebf9515e6c412985cf8f2c6b133e91f457a1f520a900164472a54c1dc58"),
    ("LGPL-2.1-only", "0e1fd8294d07a56f89328d57b6b461fc8a3a9170bb84d7d4613cf444dbfa34eb"),
    ("LGPL-2.1-only", "2cdf4f960977e5c10bbc767235106f6b78d0eb5f0bbcebca9f8b08eadcf4f926"),
    ("LGPL-2.1-only", "3c800aec5787659d9afba5c4cca63f1a09b3ef2b651f6150c88a67cee89135f1"),
    ("LGPL-2.1-only", "8d6a9d917d3215845591f1eeac6c25b098e80252a7910524de1c6fa85d381256"),
    ("LGPL-2.1-only", "cb1e0b5c08b559898079a2bf50a0d58c87de82377e3f77feae1bbcfaac194ef1"),
    ("LGPL-2.1-only", "d127854ce09ac3693751eeec9518cb874a905f31d15e42cb223aa20e5fcc6aab"),
    ("LGPL-2.1-only", "e3df1968de9c2da71f19bf016974cf3210101050ec7bf3b84c3e6c1f3eeef4c2"),
    ("LGPL-2.1-only", "fbe22cec1e4e93e95cd72e3097e64d1d09e651c1411ccc4122731d593b8a95bc"),
    ("LGPL-3.0-only", "fc35f715bc94c4297e282a781281a3d9d060ba7c9c73a3e4635540b9d15f1133"),
    ("MPL-1.1", "c7d627fafa44736c221fd95c0cc5823c5c9e362a39076a9f32b70dff239bef0f"),
    ("MPL-2.0", "2d9d6ff7cb0a17f2bc44bc41e6898e996387eb233762882d261aa9af5eb4b2a8"),
    ("MPL-2.0", "d967acc6ac57ac0410b353c5ae5266cdc1affe6b50883a3da362e3028c5c1f19"),
    ("NCSA", "bb6c44416437f5ab412ca9d762d4bdae1dc4e6a9c5afc9ac0965eb5e57b4e055"),
    ("OFL-1.1", "6a9f12c8d288ad3245fd1ccce222b434d90b6ce3b8889b52b60e697dd81ea3f2"),
    ("Unicode-3.0", "53113a39b79251016cf92b8348f303cee44e4faee1f232536754abc669dd32c8"),
    ("Unlicense", "e2380bdfe57ca73b01d0b1848a4ee630998d729b260e63082b9267100b4a7229"),
    ("WTFPL", "72cd05f9a932bab15c72312173918a9ffa76c5b149a9165957086586b94eadc8"),
    ("Zlib", "1b8c5cd52eceb19ab0bc3cb40be110b1c0e7fa2671a3fe5866e59dd1502e69c7"),
    ("Zlib", "99618428d879198d4ae824db7ad07a9d0f9214f15429de52839cbe667713f21a"),
)
