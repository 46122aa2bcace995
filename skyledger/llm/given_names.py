"""Given names by script and gender. Names that are also common words, months or places are left out."""

GIVEN_NAMES = {
    ("latin", "f"): """
        Abigail Adriana Agnes Agnieszka Aisha Alejandra Aleksandra Alexandra Alexis Alice Alicia Alina Alison Allison
        Amanda Amélie Amina Amy Ana Anastasia Andrea Angela Angelina Anita Anja Anke Ann Anna Anne Annette Annika Antonella
        Antonia Anya Ashley Astrid Audrey Ayesha Ayşe Barbara Beata Beatrice Beatriz Becky Bernadette Beth Betty Beverly
        Bianca Birgit Bonnie Brenda Bridget Brigitte Brittany Camila Camille Carla Carmen Carol Caroline Carolyn Catarina
        Catherine Cathy Cecilia Céline Chantal Charlotte Chiara Chloe Chloé Christina Christine Cindy Claire Clara Claudia
        Colleen Concepción Connie Cristina Cynthia Dagmar Daniela Danielle Deborah Debra Deepika Denise Diana Diane Dolores
        Donna Doris Dorothy Edith Eileen Elaine Eleanor Elena Eleonora Elif Elisa Elisabeth Elise Elizabeth Ella Ellen Elsa
        Emily Emma Erica Erika Esther Eva Evelyn Ewa Fatima Fatma Federica Fernanda Fiona Florentina Frances Francesca
        Franziska Françoise Frida Gabriela Gabriele Gabrielle Geraldine Gertrud Gisela Giulia Giuseppina Gloria Greta
        Gretchen Gwendolyn Hanna Hannah Heather Heidi Heike Helen Helena Helga Hélène Hilda Ida Ilaria Inès Inés Inga Ingrid
        Irene Irina Irma Isabel Isabella Isabelle Iwona Jacqueline Jana Jane Janet Janice Janina Jasmin Jean Jeanne Jennifer
        Jessica Jill Joan Joana Joanna Johanna Josephine Joyce Juana Juanita Judith Judy Julia Juliana Julie Justyna Kamala
        Karen Karin Karolina Katarzyna Kate Katharina Katherine Kathleen Kathryn Kathy Katja Katrin Kavita Kayla Kelly
        Kerstin Kimberly Kirsten Klara Kristen Kristin Kristina Lakshmi Larissa Latoya Laura Lauren Lea Leah Leila Lena
        Leticia Lina Linda Lindsay Lisa Liv Liz Lori Lorraine Louise Lucia Lucía Lucie Lucy Luisa Lydia Madeleine Magdalena
        Małgorzata Manon Manuela Marcela Margaret Margarita Margot Marguerite Maria María Mariana Marianne Marie Marina
        Marion Marjorie Marlene Marta Martha Martina Mary Mathilde Megan Melanie Melissa Meredith Mia Michelle Mildred
        Miriam Mónica Monica Monika Monique Nadia Nadine Nancy Naomi Natalia Natalie Natasha Nathalie Nicole Nina Noemi Nora
        Norma Olga Olivia Paola Patricia Patrizia Paula Pauline Peggy Petra Phyllis Pilar Priya Rachel Raquel Rebecca
        Renate Rhonda Rita Roberta Rosa Rosemary Roxanne Ruth Sabine Sabrina Samantha Sandra Sara Sarah Shannon
        Sharon Sheila Shirley Sigrid Silke Silvia Simone Sofia Sofía Sofie Sonia Sonja Sophia Sophie Stephanie Stéphanie
        Susan Susana Susanne Suzanne Svetlana Sylvia Sylvie Tamara Tammy Tanja Tatiana Teresa Theresa Thérèse Tiffany Tina
        Tracy Ulrike Ursula Ute Valentina Valeria Valerie Vanessa Vera Verónica Veronica Veronika Virginie Vivian Wanda
        Wendy Wilhelmina Ximena Yasmin Yolanda Yvonne Zeynep Zofia Zoe Zuzana""",
    ("latin", "m"): """
        Aaron Abdul Abdullah Abraham Adam Adrian Adrien Ahmad Ahmed Ahmet Alain Alan Albert Alberto Aleksander Alejandro
        Alessandro Alex Alexander Alexandre Alexandros Alfred Alfredo Ali Alistair Allan Álvaro Amit Anders Andre André
        Andreas Andrés Andrew Andrzej Andy Angelo Anil Anthony Antoine Anton Antonio António Antony Arjun Armando Arnaud
        Arnold Arthur Arturo Arun Barry Bartosz Bastien Ben Benedikt Benjamin Bernard Bernd Bernhard Bertrand Bjørn Björn
        Bob Bogdan Boris Brandon Brendan Brian Bruce Bruno Bryan Burak Carl Carlo Carlos Cédric Cesar César Charles Chris
        Christoph Christophe Christopher Claude Claudio Clément Colin Connor Craig Cristian Curtis Damien Daniel
        Daniele Danny Dariusz Darren Dave David Davide Dennis Derek Detlef Didier Diego Dieter Dietrich Dirk Dmitri Dominik
        Donald Douglas Duncan Dylan Eddie Edgar Edmund Eduardo Edward Edwin Elias Elijah Emil Emilio Emmanuel Emre Enrico
        Enrique Eric Erich Erik Ernest Ernesto Ernst Esteban Étienne Eugene Evan Fabian Fabio Federico Felipe Felix
        Ferdinand Fernando Filip Filippo Florian Francesco Francis Francisco François Franz Fred Frédéric Frederick Friedrich
        Fritz Gabriel Gareth Gary Gavin Geoffrey George Georg Georges Gerald Gérard Gerard Gerhard Gianluca Gilbert Gilles
        Giorgio Giovanni Giuseppe Gonzalo Gordon Graham Greg Gregor Gregory Grzegorz Guillaume Guillermo Günter Günther
        Gustav Gustavo Hans Harald Harold Harry Hassan Hector Héctor Heinrich Heinz Helmut Hendrik Henri Henrik Henry
        Herbert Hermann Horst Howard Hubert Hugh Hugo Hussein Iain Ian Ibrahim Ignacio Igor Isaac Ismail Ivan Iván Jacek
        Jacob Jacques Jaime Jakob Jakub James Jamie Jan Janusz Jason Javier Jeff Jeffrey Jens Jeremy Jérôme Jerry Jesse
        Jim Jimmy Joachim João Joaquín Joe Joel Johan Johannes John Johnny Jon Jonas Jonathan Jorge Jörg José Josef Joseph
        Joshua Juan Julien Julio Jürgen Justin Kamil Karl Karsten Keith Ken Kenneth Kevin Khalid Klaus Krzysztof Kumar Kurt
        Kyle Larry Lars Laurent Lawrence Leif Leon Leonard Leonardo Leroy Leszek Lorenzo Louis Luc Luca Lucas Ludwig Luigi
        Luis Luiz Lukas Luke Maciej Magnus Mahmoud Manfred Manuel Marc Marcel Marcelo Marcin Marco Marcos Marcus Marek Mario
        Marius Markus Martin Mateusz Mathieu Matteo Matthew Matthias Matthieu Maurice Mauricio Maximilian Mehmet Michael
        Michał Michel Michele Miguel Mike Mikael Mikhail Mohamed Mohammad Mohammed Muhammad Murat Mustafa Nathan
        Nathaniel Neil Nicholas Nicola Nicolas Nicolás Niels Nigel Nikhil Niklas Nikolai Norbert Olaf Oleg Oliver
        Olivier Omar Oscar Óscar Otto Owen Pablo Paolo Pascal Patrick Patrik Paul Paulo Pavel Pawel Paweł Pedro Pete
        Peter Phil Philip Philipp Philippe Phillip Pierre Pieter Pietro Piotr Rafael Rahul Rainer Rajesh Ralf Ralph Ramón
        Randy Raphaël Raúl Ravi Raymond Reinhard René Ricardo Riccardo Richard Rick Robert Roberto Rodrigo Roger
        Roland Rolf Ron Ronald Ross Roy Rudolf Russell Ryan Salvatore Sam Samuel Sandeep Sanjay Scott Sean Sebastian
        Sébastien Sergei Sergey Sergio Seth Shane Shaun Simon Stanisław Stefan Stefano Stephan Stephen Steve Steven Stuart
        Sven Tadeusz Ted Terry Theo Theodor Theodore Thierry Thomas Thorsten Tim Timothy Tobias Todd Tom Tomas Tomás Tomasz
        Tommy Tony Torsten Travis Trevor Udo Ulrich Umberto Uwe Václav Vicente Víctor Victor Vijay Vikram Vincent Vincenzo
        Vladimir Walter Warren Werner Wilhelm William Willie Wojciech Wolfgang Xavier Yusuf Yves Zachary Zbigniew""",
    ("cyrillic", "f"): """
        Алевтина Александра Алина Алиса Алла Анастасия Ангелина Анна Антонина Валентина Валерия Варвара Василиса Вера
        Вероника Виктория Галина Дарья Диана Ева Евгения Екатерина Елена Елизавета Жанна Зинаида Зоя Инна Ирина Карина Кира
        Клавдия Кристина Ксения Лариса Лидия Людмила Маргарита Марина Мария Надежда Наталия Наталья Нина Оксана Олеся Ольга
        Полина Раиса Светлана София Софья Таисия Тамара Татьяна Ульяна Юлия Яна""",
    ("cyrillic", "m"): """
        Александр Алексей Анатолий Андрей Антон Аркадий Арсений Артём Артем Богдан Борис Вадим Валентин Валерий Василий
        Виктор Виталий Владимир Владислав Всеволод Вячеслав Геннадий Георгий Герман Глеб Григорий Даниил Денис Дмитрий
        Евгений Егор Иван Игорь Илья Кирилл Константин Лев Леонид Максим Матвей Михаил Никита Николай Олег Павел Пётр Петр
        Руслан Семён Сергей Станислав Степан Тимофей Тимур Фёдор Юрий Яков Ярослав""",
    ("greek", "f"): """
        Αγγελική Αθανασία Αικατερίνη Αλεξάνδρα Αναστασία Άννα Αντωνία Βασιλική Γεωργία Δέσποινα Δήμητρα Ειρήνη Ελένη
        Ελευθερία Ευαγγελία Ευγενία Ζωή Ιωάννα Κατερίνα Κωνσταντίνα Μαργαρίτα Μαρία Μαρίνα Νίκη Ουρανία Παναγιώτα Παρασκευή
        Σοφία Σταυρούλα Στέλλα Φωτεινή Χριστίνα Χρυσούλα""",
    ("greek", "m"): """
        Αθανάσιος Αλέξανδρος Αλέξης Αναστάσιος Ανδρέας Αντώνης Απόστολος Βαγγέλης Βασίλης Γεώργιος Γιάννης Γιώργος
        Γρηγόρης Δημήτρης Δημήτριος Ευάγγελος Ηλίας Θανάσης Θεόδωρος Ιωάννης Κώστας Κωνσταντίνος Λευτέρης Μανώλης Μιχάλης
        Νικόλαος Νίκος Παναγιώτης Παύλος Πέτρος Σπύρος Σταύρος Στέλιος Σωτήρης Χαράλαμπος Χρήστος""",
}
