from tillwatch.cli import main

raise SystemExit(main())
