"""Synthetic reviews with known sentiment. They were written before the lexicons, which are not tuned on them."""

POSITIVE_REVIEWS = """
The brisket just melted in my mouth and the staff were lovely.
Hands down the best dumplings in town.
I would happily queue for this again.
Can't fault it, everything was spot on.
Generous portions at a very reasonable price.
Not greasy at all, really light and flavourful.
My kids adored the waffles.
What a gem, we'll definitely be back!
Quick, cheerful and the coffee is superb.
Never disappoints.
Worth every penny.
That chili sauce is something else, I keep dreaming about it.
Die Currywurst war ein Traum und die Bedienung total nett.
Kann ich nur weiterempfehlen!
Super Qualität zu einem fairen Preis.
Hat uns hervorragend geschmeckt.
Wir kommen auf jeden Fall wieder.
Gar nicht teuer und richtig sättigend.
Die besten Pommes der Stadt.
Alles war sauber und ging sehr zügig.
Ich bin begeistert von der Auswahl.
Saftiges Fleisch, tolle Soßen.
Da gibt es nichts zu meckern.
Schmeckt wie bei Oma.
Los tacos estaban riquísimos y el trato fue muy atento.
Lo recomiendo sin dudarlo.
Nos encantó todo lo que probamos.
Raciones abundantes y a buen precio.
Las mejores empanadas del barrio.
No tardaron nada y la carne estaba muy tierna.
Una maravilla, repetiremos seguro.
El personal es muy simpático.
Qué salsa tan sabrosa.
Todo limpio y recién hecho.
Nunca decepciona.
Para chuparse los dedos.
Les crêpes étaient un vrai régal et l'accueil chaleureux.
Je recommande les yeux fermés.
On a adoré, merci à toute l'équipe !
Portions copieuses pour un prix raisonnable.
Le meilleur burger du quartier.
Pas cher du tout et très savoureux.
Viande tendre, frites maison, rien à redire.
Un service impeccable et souriant.
Nous reviendrons avec plaisir.
C'était vraiment trop bon.
Jamais déçu par ce camion.
Ça vaut le détour.
唐揚げがジューシーでとても美味しかったです。
店員さんの対応が丁寧で気持ちよかった。
また食べたいと思います。
ボリュームたっぷりでお得でした。
友達にもおすすめしたいお店です。
野菜が新鮮で驚きました。
スープが絶品です。
子どもも大喜びでした。
期待以上の味でした。
全然脂っこくなくて食べやすい。
毎週通っています。
値段も手頃で大好きです。
""".strip().splitlines()

NEGATIVE_REVIEWS = """
The bun was stale and the patty was burnt.
We stood there for forty minutes and they forgot our order.
I wouldn't recommend this to anyone.
Way overpriced for what you get.
Found a hair in my noodles, gross.
The guy at the window was not very polite.
Soggy fries and watery sauce.
Never again.
It didn't taste fresh.
I had stomach cramps all night.
A complete waste of money.
My dog wouldn't touch it.
Das Brötchen war trocken und das Fleisch zäh.
Nie wieder!
Völlig überteuert für so eine kleine Portion.
Hat mir überhaupt nicht geschmeckt.
Die Bedienung war unhöflich und genervt.
Kann ich nicht empfehlen.
Nach dem Essen war mir übel.
Die Pommes waren matschig und versalzen.
Meine Bestellung wurde vergessen.
Der Wagen sah ziemlich schmutzig aus.
Eine riesige Enttäuschung.
Das Geld hätte ich mir sparen können.
El pan estaba duro y el pollo crudo.
No lo recomiendo para nada.
Tardaron una hora en servirnos.
Carísimo para lo que ofrecen.
El camarero fue muy grosero.
No me gustó nada la salsa.
La peor hamburguesa de mi vida.
Todo estaba soso y grasiento.
No pienso volver.
Se equivocaron con mi pedido.
Me sentó fatal la comida.
Deja mucho que desear.
Le pain était sec et la viande trop cuite.
Je ne recommande pas du tout.
Une heure de queue pour un sandwich sans goût.
Hors de prix pour une si petite portion.
Le vendeur était désagréable.
Je n'ai pas aimé la sauce.
Le pire kebab de ma vie.
Des frites molles et grasses.
Plus jamais !
Ils ont oublié la moitié de la commande.
J'ai été malade toute la nuit.
Passez votre chemin.
麺が伸びていてがっかりしました。
店員の態度が悪かったです。
二度と行きません。
値段の割に量が少なすぎる。
三十分も待たされました。
あまり美味しくなかった。
肉が硬くてパサパサでした。
注文を間違えられました。
おすすめできません。
髪の毛が入っていて不快でした。
味が薄くて物足りない。
半分残してしまいました。
""".strip().splitlines()
