from gapcube.cli import main

raise SystemExit(main())
